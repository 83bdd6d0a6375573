"""Fingerprints of documents that show how much text two documents share.

A text is parsed into phrases whose ends depend only on the characters around
them, so the same passage is cut the same way wherever it stands (locally
consistent parsing). Runs of one symbol count as one symbol. Then deterministic
coin tossing labels each symbol by the lowest bit in which it differs from the
one before; repeated on the labels, this leaves six of them, of which no two
neighbours are equal. A phrase begins wherever a label is greater than both
neighbours, so it has two symbols or more and a bounded number of them. A hash
names each phrase, the names are the symbols of the next level, and so on until
one name is left for the whole text.

A fingerprint holds that last name and a min-hash sketch of the phrases from
level ``FIRST_LEVEL`` up, which are some words long or more. Two passages that
are equal share all phrases but those at their ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm.arrays import mixed

FIRST_LEVEL = 2
# A sketch keeps the least hash in each of so many bins, as 16 bits; 0 marks an empty bin.
BINS = 64
NAME_DIGITS = 16
# Texts are parsed together up to about this many characters, so that the arrays stay in the processor's cache.
GROUP_SIZE = 1 << 19

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _coin_table(symbols: int) -> np.ndarray:
    """Labels of all pairs (symbol before, symbol): twice the lowest bit that differs, plus that bit of the symbol."""
    before, symbol = np.divmod(np.arange(symbols * symbols), symbols)
    differ = before ^ symbol
    bit = np.zeros_like(differ)
    for k in reversed(range(int(symbols - 1).bit_length())):
        bit[(differ >> k) & 1 == 1] = k
    return (2 * bit + ((symbol >> bit) & 1)).astype(np.uint8)


_BYTE_CODES = mixed(np.arange(256, dtype=np.uint64), 11)
_BYTE_COINS, _LABEL_COINS, _FEW_COINS = _coin_table(256), _coin_table(128), _coin_table(16)


def _tossed(labels: np.ndarray, first: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The next labels; a text's first symbol is compared with itself but for the lowest bit."""
    pairs = labels.astype(np.uint16)
    pairs[1:] += labels[:-1].astype(np.uint16) * np.uint16(width := math.isqrt(len(table)))
    pairs[first] = labels[first] + (labels[first] ^ 1).astype(np.uint16) * np.uint16(width)
    return table.take(pairs)


def _first_labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Six labels at most for symbols whose neighbours differ."""
    if symbols.dtype == np.uint8:
        labels = _tossed(symbols, first, _BYTE_COINS)
    else:
        before = np.empty_like(symbols)
        before[1:] = symbols[:-1]
        before[first] = symbols[first] ^ np.uint64(1)
        differ = before ^ symbols
        lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)
        bit = (lowest.view(np.uint64) >> np.uint64(52)) - np.uint64(1023)  # the exponent of a power of two
        labels = (np.uint64(2) * bit + ((symbols >> bit) & np.uint64(1))).astype(np.uint8)
        labels = _tossed(labels, first, _LABEL_COINS)
    for _ in range(2):
        labels = _tossed(labels, first, _FEW_COINS)
    return labels


def parse_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of some texts in a row, and where each text's phrases begin.

    ``first`` says where each text's symbols begin; every text has one or more.
    """
    head = np.empty(len(symbols), dtype=bool)
    head[0] = True
    np.not_equal(symbols[1:], symbols[:-1], out=head[1:])
    head[first] = True
    heads = np.flatnonzero(head)
    runs, sizes = symbols[heads], np.diff(heads, append=len(symbols))
    first = np.searchsorted(heads, first)
    labels = _first_labels(runs, first)
    # A text's last symbol begins no phrase, and its first one always does.
    begins = np.zeros(len(runs), dtype=bool)
    begins[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    begins[first[1:] - 1] = False
    begins[first] = True
    starts = np.flatnonzero(begins)
    codes = (_BYTE_CODES.take(runs) if runs.dtype == np.uint8 else runs) + sizes.astype(np.uint64)
    lengths = np.diff(starts, append=len(runs))
    powers = np.cumprod(np.full(int(lengths.max()), _FACTOR, dtype=np.uint64), dtype=np.uint64)
    place = np.arange(len(runs)) - np.repeat(starts, lengths)
    return mixed(np.add.reduceat(codes * powers[place], starts)), np.searchsorted(starts, first)


def _sketched(sketch: np.ndarray, names: np.ndarray, first: np.ndarray, owners: np.ndarray) -> None:
    """Put each text's phrase names into its bins."""
    hashes = mixed(names, 3)
    bins = (hashes >> np.uint64(32)) % np.uint64(BINS)
    rows = np.repeat(owners, np.diff(first, append=len(names)))
    # The least of 48 bits wins a bin; the lower 16 of a second hash tell the winners apart.
    np.minimum.at(sketch, rows * BINS + bins.astype(np.int64), hashes)


def fingerprints_of(texts: list[str]) -> list[str]:
    """Fingerprints of texts, all parsed together."""
    data = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(d) for d in data], dtype=np.int64)
    sketch = np.full(len(data) * BINS, ~np.uint64(0), dtype=np.uint64)
    whole = np.zeros(len(data), dtype=np.uint64)
    owners = np.flatnonzero(sizes)
    symbols = np.frombuffer(b"".join(data), dtype=np.uint8)
    first = np.cumsum(sizes[owners]) - sizes[owners]
    level = 0
    while len(owners):
        symbols, first = parse_level(symbols, first)
        level += 1
        counts = np.diff(first, append=len(symbols))
        done = counts == 1
        if level >= FIRST_LEVEL:
            _sketched(sketch, symbols, first, owners)
        elif done.any():
            _sketched(sketch, symbols[first[done]], np.arange(int(done.sum())), owners[done])
        whole[owners[done]] = symbols[first[done]]
        # Texts with one name are finished; the others go on.
        keep = np.repeat(~done, counts)
        symbols, owners, counts = symbols[keep], owners[~done], counts[~done]
        first = np.cumsum(counts) - counts
    sketch = sketch.reshape(len(data), BINS)
    marks = np.where(sketch == ~np.uint64(0), 0, mixed(sketch, 5) % np.uint64(0xFFFF) + np.uint64(1)).astype(">u2")
    return [f"{name:0{NAME_DIGITS}x}{row.tobytes().hex()}" for name, row in zip(whole.tolist(), marks)]


def _grouped(texts: list[str]) -> Iterator[list[str]]:
    """The texts in groups of about ``GROUP_SIZE`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_SIZE:
            yield group
            group, size = [], 0
    yield group


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text: hex digits, the same number for every text.

    Equal texts have equal fingerprints, different texts different ones but for
    hash collisions. NULL counts as the empty text. Whole texts are parsed.
    """

    @F.pandas_udf("string")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([f for group in _grouped(texts.fillna("").tolist()) for f in fingerprints_of(group)], dtype=object)

    return computed(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated share of phrases that two fingerprints have in common, from 0 to 1; NULL if either is NULL.

    It is 1 for equal texts only. The standard error is at most 0.07.
    """

    @F.pandas_udf("double")
    def computed(a: pd.Series, b: pd.Series) -> pd.Series:
        known = a.notna() & b.notna()
        out = pd.Series(np.nan, index=a.index, dtype=object)
        out[:] = None
        out[known] = likeness_of(a[known].tolist(), b[known].tolist()).tolist()
        return out.astype("float64") if known.all() else out

    return computed(left, right)


def likeness_of(left: list[str], right: list[str]) -> np.ndarray:
    def marks(prints: list[str]) -> np.ndarray:
        return np.frombuffer(bytes.fromhex("".join(p[NAME_DIGITS:] for p in prints)), dtype=">u2").reshape(len(prints), BINS)

    a, b = marks(left), marks(right)
    filled = ((a > 0) | (b > 0)).sum(axis=1)
    share = ((a == b) & (a > 0)).sum(axis=1) / np.maximum(filled, 1)
    same = np.array([x[:NAME_DIGITS] == y[:NAME_DIGITS] for x, y in zip(left, right)], dtype=bool)
    # Different texts with the same sketch stay just below 1.
    return np.where(same, 1.0, np.minimum(share, 1 - 1 / (2 * BINS)))
