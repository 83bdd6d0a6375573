"""Versions of values that are listed again and again in an ordered history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_versions(df: DataFrame, key: str, segment: str, order: str, values: Sequence[str], alias: str = "version") -> DataFrame:
    """Add ``alias``: which version of ``values`` a row belongs to, from 1, in the history of its ``key``.

    The history is ordered by ``segment``, then ``order``. A version begins at the
    first row and wherever a value differs from the row before it, NULL being a
    value like others; a return to older values is a new version. Rows are compared
    within their segment (such as a file), and one summary row for each segment is
    carried on to the next, so a key with a long history is spread over tasks.
    """
    state = F.struct(*values)
    within = Window.partitionBy(key, segment).orderBy(order)
    rows = df.withColumn("_state", state)
    before = F.lag(F.struct("_state")).over(within)
    rows = rows.withColumn("_first", before.isNull()).withColumn("_new", before.isNotNull() & ~before["_state"].eqNullSafe(F.col("_state")))
    rows = rows.withColumn("_place", F.sum(F.col("_new").cast("int")).over(within))
    ends = rows.groupBy(key, segment).agg(
        F.min_by("_state", order).alias("_head"), F.max_by("_state", order).alias("_tail"), F.max("_place").alias("_changes")
    )
    across = Window.partitionBy(key).orderBy(segment)
    tail = F.lag(F.struct("_tail")).over(across)
    ends = ends.withColumn("_begins", (tail.isNull() | ~tail["_tail"].eqNullSafe(F.col("_head"))).cast("int"))
    start = F.sum(F.col("_begins") + F.col("_changes")).over(across) - F.col("_changes")
    carried = ends.select(F.col(key).alias("_key"), F.col(segment).alias("_segment"), start.alias("_start"))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(segment).eqNullSafe(F.col("_segment"))
    numbered = rows.join(carried, same).withColumn(alias, (F.col("_start") + F.col("_place")).cast("int"))
    return numbered.drop("_state", "_first", "_new", "_place", "_key", "_segment", "_start")
