"""Removing passages of words that repeat anywhere, by relative Lempel-Ziv parsing.

Segments that may share passages form the reference of their block, indexed by
the order of the strings that start at each word. Every segment is then parsed
greedily into factors, each the longest string that the reference also holds
elsewhere. A window inside a long factor repeats; one that lies across the end
of a factor may still repeat as a whole, so those are looked up one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import Texts, hashed_words, text_slices
from tidewater.llm.repeats import Segments, Windows, covered, repeated_spans, sorted_suffixes
from tidewater.sources.tables import read_table

LENGTH = 35
GRAM = 12


def longest_matches(words: np.ndarray, most: int) -> np.ndarray:
    """For each place, how many words from there on also stand somewhere else, ``most`` at the most.

    0 ends a segment and matches nothing. The longest match of a place is with
    one of its neighbours in the order of suffixes.
    """
    order = sorted_suffixes(words, 1, most)
    padded = np.concatenate([words, np.zeros(most, words.dtype)])
    above, below = order[:-1], order[1:]
    shared = np.zeros(len(above), dtype=np.int64)
    open_pairs = np.arange(len(above))
    for k in range(most):
        left = padded[above[open_pairs] + k]
        open_pairs = open_pairs[(left == padded[below[open_pairs] + k]) & (left != 0)]
        if not len(open_pairs):
            break
        shared[open_pairs] = k + 1
    matches = np.zeros(len(words), dtype=np.int64)
    matches[above] = shared
    matches[below] = np.maximum(matches[below], shared)
    return matches


def parsed_repeats(segments: Segments, length: int = LENGTH) -> np.ndarray:
    """Whether the window of ``length`` words from each word on is found elsewhere in the block."""
    sizes = segments.sizes + 1
    inner = np.ones(int(sizes.sum()), dtype=bool)
    ends = np.cumsum(sizes) - 1
    inner[ends] = False
    words = np.zeros(len(inner), dtype=np.int64)
    words[inner] = np.unique(segments.symbols, return_inverse=True)[1] + 1
    matches = longest_matches(words, 2 * length)
    found = np.zeros(len(words), dtype=bool)
    at, end = ends + 1 - sizes, ends
    while len(at):
        factor = matches[at]
        next_at = np.minimum(at + np.maximum(factor, 1), end)
        long = factor >= length
        for k in range(length):  # a factor has at most twice the words of a window
            found[(at + k)[long & (factor - k >= length)]] = True
        found[(at + length)[factor == 2 * length]] = True
        # Windows across the factor's end, looked up at each start.
        across = next_at[:, None] - np.arange(1, length)[None, :]
        across = across[across >= at[:, None]]
        found[across] |= matches[across] >= length
        more = next_at < end
        at, end = next_at[more], end[more]
    return found[inner]


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = hashed_words(texts, fold_case=False)
    return words.hashes, words.bounds


PASSAGES = Windows(LENGTH, GRAM, False, _words, parsed_repeats)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans").to_pylist()
        for texts in text_slices(batch.column("text")):
            words = hashed_words(texts, fold_case=False)
            counts, removed, digests = np.diff(words.bounds), [], []
            for i in range(len(texts)):
                low, high = words.bounds[i], words.bounds[i + 1]
                gone = covered(spans[texts.first + i], high - low)
                removed.append(int(gone.sum()))
                if removed[-1] == high - low:
                    digests.append(hashlib.sha256(b"").hexdigest())
                    continue
                starts, ends = words.starts[low:high][~gone], words.ends[low:high][~gone]
                data = texts.data[starts[0] : ends[-1]].tobytes()
                shift = starts[0]
                kept = b" ".join([data[a:b] for a, b in zip((starts - shift).tolist(), (ends - shift).tolist())])
                digests.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )


def repeated_passage_spans(docs: DataFrame) -> DataFrame:
    """Documents ``(doc_id, text)`` with ``spans``: packed uint32 pairs, first word of a repeated passage and the one after it.

    A word counts if a window of 35 words that covers it also starts anywhere
    else, in the same document too, so no copy is spared. NULL and short texts
    have no spans; equal rows repeat each other. Spans may overlap.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.lit(0).cast("long").alias("doc"), "text")
    return repeated_spans(keyed, PASSAGES, np.uint64)


def document_words_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 35 words that repeat, as a digest."""
    spans = repeated_passage_spans(read_table(spark, tables_dir, "documents"))
    return spans.select("doc_id", "text", "spans").mapInArrow(_kept, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
