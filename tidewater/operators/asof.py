"""As-of joins: for each row, the latest row of another table that is not after it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, key: str, time: str, seconds: int, tie: Sequence[str], columns: Sequence[str], alias: str = "latest") -> DataFrame:
    """Rows of ``left`` with ``alias``: a struct of ``columns`` of the latest row of ``right``, or NULL.

    That row has an equal ``key``, which isn't NULL, and a ``time`` at most
    ``seconds`` before and not after that of the left row; among equal times the
    greatest ``tie`` wins. Both sides are sorted together once. Time is cut into
    slices of ``seconds``: right rows also stand in the slice after their own, so
    every slice of a key is settled by itself and a hot key is spread over tasks.
    """
    # Left rows without a key match nothing; they are dealt out by their time.
    at = F.floor(F.unix_micros(time) / (int(seconds) * 1_000_000)).cast("bigint")
    found = F.struct(F.col(time).alias("_time"), *tie, *[c for c in columns if c not in tie])
    events = right.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.explode(F.array(at, at + 1)).alias("_slice"), F.col(time).alias("_at"), F.lit(0).alias("_side"), found.alias("_found")
    )
    asks = left.select(F.col(key).alias("_key"), at.alias("_slice"), F.col(time).alias("_at"), F.lit(1).alias("_side"), F.struct("*").alias("_row"))
    both = events.unionByName(asks, allowMissingColumns=True)
    # At equal times right rows come first, in the order of their ties.
    order = Window.partitionBy("_key", "_slice").orderBy("_at", "_side", *[F.col(f"_found.{c}") for c in tie]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = both.withColumn("_last", F.last("_found", ignorenulls=True).over(order)).where("_side = 1")
    near = F.col("_key").isNotNull() & (F.unix_micros("_at") - F.unix_micros("_last._time") <= int(seconds) * 1_000_000)
    return seen.select("_row.*", F.when(near, F.struct(*[F.col(f"_last.{c}").alias(c) for c in columns])).alias(alias))
