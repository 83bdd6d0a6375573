"""Splitting text into token rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import SPACE, Delimiter, java_split, java_trim


def explode_tokens(
    df: DataFrame,
    text: str | Column,
    keep: Sequence[str | Column] = (),
    delimiter: Delimiter = SPACE,
    token: str = "token",
    position: str | None = None,
    trim_tokens: bool = False,
) -> DataFrame:
    """One row per token of ``text``, keeping the ``keep`` columns.

    ``position`` names an optional 1-based position column; ``trim_tokens``
    strips characters up to U+0020 from each token. NULL text gives no rows.
    """
    parts = java_split(text, delimiter)
    if trim_tokens:
        parts = F.transform(parts, lambda t: java_trim(t))
    if position:
        out = df.select(*keep, F.posexplode(parts).alias("_pos", token))
        return out.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return df.select(*keep, F.explode(parts).alias(token))
