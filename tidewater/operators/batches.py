"""Tumbling batches and sliding windows over a time column, and zero-filling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _seconds(value: int) -> str:
    return f"{int(value)} seconds"


def batch_end(ts: str | Column, seconds: int) -> Column:
    """End of the epoch-aligned interval [start, end) of ``seconds`` that holds ``ts``."""
    return F.window(ts, _seconds(seconds)).end


def with_sliding_window(df: DataFrame, ts: str, length: int, slide: int) -> DataFrame:
    """One row per (row, window) for every epoch-aligned window of ``length`` seconds
    starting every ``slide`` seconds that holds ``ts``; adds window_start and window_end."""
    return (
        df.withColumn("_w", F.window(ts, _seconds(length), _seconds(slide)))
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def every_end(spark: SparkSession, ends: DataFrame, column: str, step: int) -> DataFrame:
    """All ends from the smallest to the largest value of ``ends[column]``, ``step`` seconds apart.

    The bounds come from a single-row aggregate; the ends themselves are
    generated as a distributed range, so long spans never sit in one row.
    """
    bounds = ends.agg(
        F.unix_micros(F.min(column)).alias("lo"), F.unix_micros(F.max(column)).alias("hi")
    ).first()
    schema = f"{column} TIMESTAMP"
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    step_us = int(step) * 1_000_000
    count = (bounds["hi"] - bounds["lo"]) // step_us + 1
    return spark.range(0, count).select(
        F.timestamp_micros(F.lit(bounds["lo"]) + F.col("id") * F.lit(step_us)).alias(column)
    )


def zero_filled(
    spark: SparkSession,
    counts: DataFrame,
    column: str,
    step: int,
    value_columns: list[str],
) -> DataFrame:
    """Give every end between the first and last one a row, with 0 for missing values."""
    ends = every_end(spark, counts.select(column), column, step)
    joined = ends.join(counts, column, "left")
    return joined.select(column, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in value_columns])


def sliding_counts(
    df: DataFrame,
    ts: str,
    keys: list[str],
    length: int,
    slide: int,
    weight: Column | None = None,
    alias: str = "count",
) -> DataFrame:
    """Sum of ``weight`` (default 1 per row) per sliding window and keys.

    Rows are first summed into panes of gcd(length, slide) seconds, with a
    map-side partial aggregate; each pane total is then added to the
    length/slide windows that cover it. Only pane totals are expanded and
    shuffled, however many rows a pane holds. Adds window_start and window_end.
    """
    pane = math.gcd(int(length), int(slide))
    weight = F.lit(1) if weight is None else weight
    panes = (
        df.withColumn("_pane", F.window(ts, _seconds(pane)).start)
        .groupBy("_pane", *keys)
        .agg(F.sum(weight.cast("bigint")).alias("_n"))
    )
    windows = with_sliding_window(panes, "_pane", length, slide)
    return windows.groupBy("window_start", "window_end", *keys).agg(F.sum("_n").alias(alias))
