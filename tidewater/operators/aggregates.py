"""Grouped aggregates with an optional scope (batch or window columns)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reduce_by_key(df: DataFrame, scope: Sequence[str], key: str, value: str, alias: str = "total") -> DataFrame:
    """Sum ``value`` per scope and key as a 64-bit integer; NULL keys are skipped.

    NULL values are ignored and an all-NULL group gives NULL. Plans as a
    partial and a final hash aggregate, so hot keys are combined before the
    shuffle.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(*scope, key)
        .agg(F.sum(F.col(value).cast("bigint")).alias(alias))
    )


def count_by(df: DataFrame, columns: Sequence[str | Column], alias: str = "count") -> DataFrame:
    """Count rows per distinct combination of ``columns`` (NULL is a value of its own)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(alias))


def text_slices(df: DataFrame, scope: Sequence[str], slices: Sequence[str | Column], order: Sequence[str], text: str, separator: str) -> DataFrame:
    """``scope, _slice, _text, _texts``: the texts of each slice joined in the order of ``order``, and how many they are.

    ``slices`` cut the order of a fold into consecutive parts, such as files.
    """
    ordered = F.sort_array(F.collect_list(F.struct(*order, F.col(text).alias("_t"))))
    keys = [F.col(c).alias(f"_s{i}") if isinstance(c, str) else c.alias(f"_s{i}") for i, c in enumerate(slices)]
    joined = df.select(*df.columns, *keys).groupBy(*scope, *[f"_s{i}" for i in range(len(keys))]).agg(
        F.array_join(F.transform(ordered, lambda s: s["_t"]), separator).alias("_text"), F.count(F.lit(1)).alias("_texts")
    )
    return joined.select(*scope, F.struct(*[f"_s{i}" for i in range(len(keys))]).alias("_slice"), "_text", "_texts")


def joined_slices(slices: DataFrame, scope: Sequence[str], separator: str, alias: str = "folded", count: str = "_texts") -> DataFrame:
    """Fold the slices of each scope group into one text, ``alias``, and add up ``count``.

    Only the slices of a group are sorted together, never all of its texts.
    """
    ordered = F.sort_array(F.collect_list(F.struct("_slice", "_text")))
    return slices.groupBy(*scope).agg(F.array_join(F.transform(ordered, lambda s: s["_text"]), separator).alias(alias), F.sum("_texts").alias(count))
