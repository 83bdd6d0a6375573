"""Joins and cogroups of two streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import java_trim
from tidewater.operators.joins import self_join

BATCH_PAIRS_SCHEMA = "batch_end TIMESTAMP, line STRING, left_one INT, right_one INT"


def joined_batches(lines: DataFrame, seconds: int = 5, delay: str = "1 hour") -> DataFrame:
    """``BATCH_PAIRS_SCHEMA``: each trimmed line paired with 1, joined with the same stream on equal text within its batch.

    Both sides wait in the join's state until the watermark, ``delay`` behind the
    newest landing, has passed their batch. Pairs come out as soon as both lines
    are there; files that land later than that are dropped.
    """
    timely = lines.withWatermark("modified", delay).dropDuplicatesWithinWatermark(["path", "line_no"])
    weighted = timely.select(F.window("modified", f"{int(seconds)} seconds").alias("batch"), java_trim("value").alias("line"), F.lit(1).alias("one"))
    pairs = self_join(weighted, ["batch", "line"], {"one": "left_one"}, {"one": "right_one"})
    return pairs.select(F.col("batch.end").alias("batch_end"), "line", "left_one", "right_one")


def cogrouped(left: DataFrame, right: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """``keys, left, right``: for keys found in either stream, both streams' values as lists in the order of ``order``.

    A side without the key gives an empty list. The streams are tagged and put
    together, so one stateful group holds both lists. Rows that are equal in
    ``order`` and ``value`` are copies and count once. Written in update mode, a
    key that got new rows comes out again with its full lists.
    """

    def side(column: Column) -> Column:
        return F.transform(F.sort_array(F.collect_set(column)), lambda item: item[value])

    item = F.struct(*order, value)
    tagged = left.select(*keys, item.alias("_left"), F.lit(None).alias("_right")).unionByName(right.select(*keys, F.lit(None).alias("_left"), item.alias("_right")))
    return tagged.groupBy(*keys).agg(side(F.col("_left")).alias("left"), side(F.col("_right")).alias("right"))
