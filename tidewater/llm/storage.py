"""Intermediate tables that end a lineage and outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import fresh_subdir

# Spark's setting to delete a query's shuffle files as soon as it ends.
DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below the cluster's shared checkpoint folder and read it back.

    The result depends on files only, so a lost executor costs no earlier work,
    and using it several times does not compute it again. The folder is left in
    place because the returned DataFrame reads it. Shuffle files of the work are
    deleted when it ends, so a job of many steps needs the disk of its largest.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, purpose)
    before = spark.conf.get(DROP_SHUFFLE_FILES, "false")
    spark.conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)
