"""Comparisons with earlier rows of an ordered sequence, such as the offsets of a partition.

A plain window over a whole partition would put all of its rows in one task.
Here the order column is cut into fixed-width segments: each row is compared
with earlier rows of its own segment, and with a one-row summary carried over
from earlier segments. Every task then holds at most one segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEGMENT = 1 << 20


def _segmented(df: DataFrame, order: str, segment: int) -> DataFrame:
    return df.withColumn("_seg", F.floor(F.col(order) / F.lit(segment)).cast("bigint"))


def previous_value(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    value: str,
    alias: str,
    segment: int = DEFAULT_SEGMENT,
) -> DataFrame:
    """Add ``alias``: ``value`` of the row with the nearest smaller ``order`` in the same group.

    ``order`` must be unique within a group. The first row of a group gets NULL.
    """
    seg = _segmented(df, order, segment)
    inner = Window.partitionBy(*groups, "_seg").orderBy(order)
    seg = seg.withColumn("_prev", F.lag(value).over(inner))
    last = seg.groupBy(*groups, "_seg").agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    carry = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*groups).orderBy("_seg"))
    ).drop("_last")
    joined = seg.join(carry, [*groups, "_seg"], "left")
    return joined.withColumn(alias, F.coalesce(F.col("_prev"), F.col("_carry"))).drop("_prev", "_carry", "_seg")


def running_max_before(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    value: str,
    alias: str,
    segment: int = DEFAULT_SEGMENT,
) -> DataFrame:
    """Add ``alias``: the greatest ``value`` among rows of the same group with a smaller ``order``.

    ``order`` must be unique within a group. The first row of a group gets NULL.
    """
    seg = _segmented(df, order, segment)
    inner = Window.partitionBy(*groups, "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_within", F.max(value).over(inner))
    peak = seg.groupBy(*groups, "_seg").agg(F.max(value).alias("_peak"))
    earlier = Window.partitionBy(*groups).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = peak.withColumn("_carry", F.max("_peak").over(earlier)).drop("_peak")
    joined = seg.join(carry, [*groups, "_seg"], "left")
    return joined.withColumn(alias, F.greatest(F.col("_within"), F.col("_carry"))).drop("_within", "_carry", "_seg")
