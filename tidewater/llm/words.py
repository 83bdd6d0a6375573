"""Column expressions over the words of a text, for jobs that stay in the JVM.

A word is a maximal run of characters other than the space and the control
characters tab to carriage return (``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_list(text: Column) -> Column:
    """The words of ``text`` in order; an empty list for NULL, empty and blank texts."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 for NULL."""
    return F.size(word_list(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` and its lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(words: Column, length: int) -> Column:
    """64-bit hashes of every run of ``length`` consecutive words; empty for shorter lists."""
    return windows(words, length, F.xxhash64)


def windows(words: Column, length: int, joined: Callable[..., Column]) -> Column:
    """``joined(word, next word, ...)`` for every run of ``length`` consecutive words."""

    def runs(w: Column) -> Column:
        made = F.transform(w, lambda first, i: joined(first, *[F.get(w, i + k) for k in range(1, length)]))
        return F.slice(made, F.lit(1), F.greatest(F.size(w) - (length - 1), F.lit(0)))

    return let(words, runs)
