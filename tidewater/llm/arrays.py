"""Texts of an Arrow column as flat arrays of bytes and words, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some 60 bytes for each byte of text, so texts are handled in slices of about this size.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 4095

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(256, dtype=np.uint64), 7)


@dataclass
class Texts:
    """Some texts in a row: text i has the bytes ``data[offsets[i]:offsets[i + 1]]``; NULL ones have none."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a column in slices; a slice holds more than ``slice_bytes`` only if a single text does."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(ends, ends[at] + slice_bytes, side="right")) - 1
        to = min(max(to, at + 1), at + SLICE_ROWS, len(column))
        yield Texts(at, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to


@dataclass
class Words:
    """Words of some texts in a row: text i has the words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hashed_words(texts: Texts, fold_case: bool) -> Words:
    """Split texts at ASCII white space; each word gets a 64-bit hash of its bytes, A-Z in lower case if asked."""
    data, offsets = texts.data, texts.offsets
    word = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=word[1:-1])
    begins, stops = word[1:] & ~word[:-1], word[:-1] & ~word[1:]
    # Words end with their text: a cut inside a run of word bytes both ends and begins one.
    cuts = offsets[1:-1][word[offsets[1:-1]] & word[offsets[1:-1] + 1]]
    begins[cuts], stops[cuts] = True, True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, bounds)
    inner = data[word[1:-1]]
    sizes = ends - starts
    heads = np.cumsum(sizes) - sizes
    powers = np.full(int(sizes.max()), _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    place = np.arange(len(inner)) - np.repeat(heads, sizes)
    codes = _BYTE_CODES[_LOWER[inner] if fold_case else inner] * powers[place]
    return Words(mixed(np.add.reduceat(codes, heads) + sizes.astype(np.uint64)), starts, ends, bounds)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring hashes, across texts; the last ``length - 1`` places have none."""
    if length > len(hashes):
        return np.zeros(0, np.uint64)
    # Runs of 1, 2, 4, ... hashes are joined as the binary digits of the length ask.
    joined, have = None, 0
    power, base, size = hashes, _BASE, 1
    while True:
        if length & size:
            joined = power if joined is None else joined[: len(hashes) - have - size + 1] * base + power[have:]
            have += size
        if have == length:
            return mixed(joined)
        power = power[:-size] * base + power[size:]
        base, size = np.uint64(int(base) ** 2 % (1 << 64)), 2 * size


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``starts[i], starts[i] + 1, ...``, ``sizes[i]`` of them, for every i in a row."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
