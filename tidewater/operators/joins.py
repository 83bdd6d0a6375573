"""Equi-joins, cogroups and matching against a bounded list of entries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lists of entries up to this many rows are shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the DataFrame is returned unchanged and the planner chooses
    a shuffle join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df), True
    return df, False


def self_join(
    df: DataFrame,
    keys: Sequence[str],
    left: dict[str, str],
    right: dict[str, str],
) -> DataFrame:
    """Inner join of ``df`` with itself on ``keys``; a key held by n rows gives n² rows.

    ``left`` and ``right`` map source columns to output names for each side, so
    both sides' columns survive under distinct names. NULL keys match nothing.
    The join shuffles both sides on the keys; adaptive skew handling splits a
    hot key's partition across tasks.
    """
    lhs = df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *[F.col(c).alias(n) for c, n in left.items()])
    rhs = df.select(*[F.col(k).alias(f"_j{i}") for i, k in enumerate(keys)], *[F.col(c).alias(n) for c, n in right.items()])
    cond = [lhs[f"_k{i}"] == rhs[f"_j{i}"] for i in range(len(keys))]
    joined = lhs.join(rhs, cond, "inner")
    return joined.select(*[F.col(f"_k{i}").alias(k) for i, k in enumerate(keys)], *left.values(), *right.values())


def self_cogroup(df: DataFrame, scope: Sequence[str], key: str, value: str,
                 left_alias: str = "left_vals", right_alias: str = "right_vals") -> DataFrame:
    """Cogroup of ``df`` with itself: both lists are the key's values, computed once."""
    values = F.transform(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v")))), lambda s: s["v"])
    grouped = df.groupBy(*scope, key).agg(values.alias(left_alias))
    return grouped.withColumn(right_alias, F.col(left_alias))


def matching_rows(
    df: DataFrame,
    column: str,
    entries: DataFrame,
    entry: str = "entry",
    keep: bool = True,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows whose ``column`` equals some entry exactly (or, with ``keep=False``, none).

    A bounded list of entries is broadcast once to every task, so the large
    side is never shuffled.
    """
    keys, _ = bounded_broadcast(entries.select(F.col(entry).alias("_entry")).distinct(), max_broadcast_rows)
    how = "left_semi" if keep else "left_anti"
    return df.join(keys, df[column] == keys["_entry"], how)


def shipped_entries(entries: DataFrame, entry: str = "entry", max_rows: int = DEFAULT_BROADCAST_ROWS) -> Callable[[Column], Column]:
    """A test whether a text equals some entry, for streams: the list reaches every worker once, not with every micro-batch."""
    if entries.count() > max_rows:
        raise ValueError(f"more than {max_rows} entries can't be shipped to every worker")
    listed = entries.sparkSession.sparkContext.broadcast(frozenset(row[0] for row in entries.select(entry).collect() if row[0] is not None))

    @F.pandas_udf("boolean")
    def is_listed(texts: pd.Series) -> pd.Series:
        return texts.isin(listed.value)

    return is_listed


def entry_match_counts(
    df: DataFrame,
    column: str,
    entries: DataFrame,
    entry: str = "entry",
    alias: str = "matches",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """For every entry row, the number of rows of ``df`` whose ``column`` equals it (0 if none).

    Rows are first filtered against the broadcast entries and counted per
    value with a map-side partial aggregate, so only matching values reach the
    shuffle; the small counts are then joined back onto the entries.
    """
    matched = matching_rows(df, column, entries, entry, True, max_broadcast_rows)
    counts = matched.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    joined = entries.join(counts, entries[entry] == counts["_value"], "left")
    return joined.select(F.col(entry), F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(alias))
