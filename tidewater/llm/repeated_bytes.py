"""Removing byte strings that an earlier document holds, found on a Burrows-Wheeler transform.

Segments that may share strings are joined to one text and sorted to its
transform, whose symbols are groups of five bytes. Starting from single groups,
intervals of equal prefixes are extended backward, breadth first, so common
prefixes come out by increasing length; an interval that shrinks to one suffix
is dropped, and the search stops at the minimum length. What is left are all
sets of positions with an equal string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import Texts
from tidewater.llm.repeats import Segments, Windows, covered, ordered, repeated_spans, sorted_suffixes
from tidewater.sources.tables import read_table

LENGTH = 50
GRAM = 24
# Bytes put in front in one step of the search; LENGTH is a multiple of it.
GROUP = 5
# Ends a segment; UTF-8 never has this byte.
END = 0xFF


def byte_groups(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of the group of bytes from each place on, and whether it lies within one segment."""
    padded = np.concatenate([text, np.full(GROUP, END, np.uint8)])
    group, whole = np.zeros(len(text), dtype=np.uint64), np.ones(len(text), dtype=bool)
    for k in range(GROUP):
        part = padded[k : k + len(text)]
        group = (group << np.uint64(8)) | part
        whole &= part != END
    bits = np.uint64(24)  # 40 bits of bytes leave room for the places of 16 million
    if len(text) >> 24:
        return np.unique(group, return_inverse=True)[1].astype(np.int32) + 1, whole
    packed = np.sort((group << bits) | np.arange(len(text), dtype=np.uint64))
    rank = np.empty(len(text), dtype=np.int32)
    rank[(packed & np.uint64(0xFFFFFF)).astype(np.int64)] = np.cumsum(np.append(True, np.diff(packed >> bits) != 0))
    return rank, whole


def common_prefixes(transform: np.ndarray, whole: np.ndarray, steps: int) -> np.ndarray:
    """For each row of a Burrows-Wheeler transform, a number that rows with the same first ``steps`` symbols share; 0 for single ones.

    ``whole`` says, by row, whether its first symbol counts; prefixes with others are left out.
    """
    source, _ = ordered(transform, np.zeros_like(transform))  # where a row's string leads without its first symbol
    front = transform[source]
    new_front = np.append(True, front[1:] != front[:-1])
    interval = np.where(whole, front, 0)
    for _ in range(steps - 1):
        longer = np.where(whole, interval[source], 0)
        number = np.cumsum(np.append(True, longer[1:] != longer[:-1]) | new_front, dtype=np.int32)
        alone = np.bincount(number) < 2
        interval = np.where((longer == 0) | alone[number], 0, number)
        if not interval.any():
            break
    return interval


def held_earlier(segments: Segments, length: int = LENGTH) -> np.ndarray:
    """Whether the string of ``length`` bytes from each byte on is also in a segment of an earlier document."""
    sizes = segments.sizes + 1
    text = np.full(int(sizes.sum()), END, dtype=np.uint8)
    inner = np.ones(len(text), dtype=bool)
    inner[np.cumsum(sizes) - 1] = False
    text[inner] = segments.symbols
    group, whole = byte_groups(text)
    order = sorted_suffixes(group, GROUP, length)
    interval = common_prefixes(group[order - GROUP], whole[order], length // GROUP)
    doc = np.repeat(segments.docs, sizes)[order]
    oldest = np.full(int(interval.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(oldest, interval, doc)
    found = np.zeros(len(text), dtype=bool)
    found[order] = (interval > 0) & (oldest[interval] < doc)
    return found[inner]


def _bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.offsets


BYTE_STRINGS = Windows(LENGTH, GRAM, True, _bytes, held_earlier)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data = text.as_buffer() if text.is_valid else b""
            if not spans:
                rows.append((len(data), 0, 0, hashlib.sha256(data).hexdigest()))
                continue
            gone = covered(spans, len(data))
            kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
            runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            rows.append((len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
        n_bytes, n_removed, n_spans, digest = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(digest, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def earlier_byte_spans(docs: DataFrame) -> DataFrame:
    """Documents ``(doc_id, text)`` with ``spans``: packed uint32 pairs, start and end of bytes held by earlier documents.

    A byte counts if a string of 50 bytes that covers it also starts in a
    document of a smaller doc_id. NULL and short texts have no spans; a NULL id
    is the smallest; rows of one doc_id don't count against each other. Spans
    may overlap; ``repeats.covered`` unites them.
    """
    age = F.coalesce("doc_id", F.lit(-(1 << 63)))
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), age.alias("doc"), "text")
    return repeated_spans(keyed, BYTE_STRINGS, np.uint8)


def document_bytes_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the strings of 50 bytes that an earlier one holds, as a digest."""
    spans = earlier_byte_spans(read_table(spark, tables_dir, "documents"))
    return spans.select("doc_id", "text", "spans").mapInArrow(_kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
