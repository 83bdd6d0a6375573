"""Top-k rows, overall or per scope."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    scope: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows by ``order`` (overall, or per scope), with a 1-based position.

    Without a scope this plans as a take-ordered step: each task keeps its own
    k best rows and only those meet in one task. With a scope, the ranking
    window's limit is applied before the shuffle as well.
    """
    if not scope:
        best = df.orderBy(*order).limit(k)
        return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*scope).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= k)
