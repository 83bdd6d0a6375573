"""Functions registered under names callable from SQL.

``StrLen`` and ``fun`` are SQL functions whose bodies are built-in
expressions, so they are inlined into the plan and compiled with it.
``CountSameName`` is an aggregate evaluated in Python over Arrow batches. It can
merge partial counts, so a large group needn't be shuffled to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Length in UTF-16 code units, as an INT.
STRLEN_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION StrLen(s STRING) RETURNS INT "
    "RETURN CAST(octet_length(encode(s, 'UTF-16BE')) DIV 2 AS INT)"
)

# The text, then the number, then a tilde; NULL text is written as ``null``.
FUN_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION fun(s STRING, n INT) RETURNS STRING "
    "RETURN format_string('%s%d~', s, n)"
)


def register_name_functions(spark: SparkSession) -> None:
    """Register ``StrLen(s)`` and ``fun(s, n)`` for this session."""
    spark.sql(STRLEN_SQL)
    spark.sql(FUN_SQL)


def register_count_same_name(spark: SparkSession) -> None:
    """Register the aggregate ``CountSameName(x)``, and ``CountSameName(x, rows)``, which merges counts of parts of a group."""

    # Defined here so that it is shipped to the workers by value.
    def count_rows(values: pd.Series, rows: pd.Series | None = None) -> int:
        """Rows of the group, NULL values included (the values themselves are not inspected)."""
        return int(len(values) if rows is None else rows.sum())

    spark.udf.register("CountSameName", F.pandas_udf(count_rows, T.IntegerType(), F.PandasUDFType.GROUPED_AGG))


def counted_parts(df: DataFrame, column: str) -> DataFrame:
    """``column, rows``: the rows of each value, counted where they are read, to be merged after the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.Table.from_batches([batch]).group_by(column).aggregate([([], "count_all")])
            yield from counts.select([column, "count_all"]).rename_columns([column, "rows"]).to_batches()

    schema = T.StructType([df.schema[column], T.StructField("rows", T.LongType())])
    return df.select(column).mapInArrow(count, schema)


# The parts of a group are merged by the same aggregate that counts plain rows.
COUNT_SAME_NAME_SQL = "SELECT name, CountSameName(name, rows) AS count FROM {parts} GROUP BY name"
