"""Token ids of a corpus in compact binary files of byte planes.

Documents stand in ascending order of doc_id, spread over files by ranges of it.
A file holds its documents' ids, one after the other, in chunks of a fixed
number of ids. A chunk is transposed: first the lowest byte of every id, then
the next byte, and so on, each plane compressed by itself, since high bytes
are nearly constant and compress to almost nothing. After the chunks come the
documents' ids and lengths and an index of the chunks, so that a reader can
start anywhere.

Layout: chunks; doc_ids (int64), NULL marks (uint8) and lengths (int64), each
compressed; the index as JSON; its size (uint64, little-endian); ``MAGIC``.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.storage import stored
from tidewater.session import fresh_subdir
from tidewater.sources.tables import read_table

MAGIC = b"IDPLANE1"
CHUNK_IDS = 1 << 18
ID_BYTES = 4
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Words whose ids a worker remembers; it starts afresh when they are so many.
KNOWN_WORDS = 1_000_000
# Separates words that are encoded in one call. It is a token of its own.
MARK = "\x01"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Each byte of the ids, lowest first, compressed as a plane of its own."""
    packer = zstandard.ZstdCompressor(level=1)
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES).T)
    return [packer.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    unpacker = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(unpacker.decompress(p, max_output_size=max(count, 1)), dtype=np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").reshape(-1)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a local path or URI, in Hadoop's spelling too (``file:/x``)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def write_id_file(path: str, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write ``(doc_id, ids as little-endian uint32)`` to ``path``; returns the numbers of documents and ids."""
    store, place = open_store(path)
    doc_ids, sizes, chunks, waiting = [], [], [], bytearray()
    full = CHUNK_IDS * ID_BYTES
    with store.open_output_stream(place) as out:

        def flush(size: int) -> None:
            planes = to_planes(np.frombuffer(bytes(waiting[:size]), dtype="<u4"))
            chunks.append([out.tell(), size // ID_BYTES, [len(p) for p in planes]])
            out.write(b"".join(planes))
            del waiting[:size]

        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            sizes.append(len(ids) // ID_BYTES)
            waiting += ids
            while len(waiting) >= full:
                flush(full)
        if waiting:
            flush(len(waiting))
        tables = [
            np.array([x or 0 for x in doc_ids], dtype="<i8"),
            np.array([x is None for x in doc_ids], dtype=np.uint8),
            np.array(sizes, dtype="<i8"),
        ]
        packed = [zstandard.ZstdCompressor().compress(t.tobytes()) for t in tables]
        index = json.dumps({"documents": len(sizes), "tables": [out.tell(), [len(p) for p in packed]], "chunks": chunks}).encode()
        out.write(b"".join(packed) + index + len(index).to_bytes(8, "little") + MAGIC)
    return len(sizes), int(sum(sizes))


def read_id_file(path: str) -> Iterator[tuple[int | None, int, int]]:
    """``(doc_id, number of ids, crc32 of the ids)`` of every document in a file, one chunk in memory at a time."""
    store, place = open_store(path)
    with store.open_input_file(place) as file:
        end = file.size() - len(MAGIC) - 8
        size, magic = file.read_at(8, end), file.read_at(len(MAGIC), end + 8)
        if magic != MAGIC:
            raise ValueError(f"{path} is not a file of token ids")
        size = int.from_bytes(size, "little")
        index = json.loads(file.read_at(size, end - size))
        at, tables = index["tables"][0], []
        for length, kind in zip(index["tables"][1], ("<i8", np.uint8, "<i8")):
            tables.append(np.frombuffer(zstandard.ZstdDecompressor().decompress(file.read_at(length, at)), dtype=kind))
            at += length

        def pieces() -> Iterator[memoryview]:
            for start, count, lengths in index["chunks"]:
                planes = []
                for length in lengths:
                    planes.append(file.read_at(length, start))
                    start += length
                yield memoryview(from_planes(planes, count).tobytes())

        rest, piece = pieces(), memoryview(b"")
        for doc_id, null, count in zip(*[t.tolist() for t in tables]):
            crc, left = 0, count * ID_BYTES
            while left:
                piece = piece or next(rest)
                crc = zlib.crc32(piece[:left], crc)
                left, piece = left - min(left, len(piece)), piece[left:]
            yield None if null else doc_id, count, crc


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that a word's ids don't depend on its neighbours.

    Every word goes to the tokenizer once and is then remembered.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        mark = tokenizer.encode(MARK, add_special_tokens=False).ids
        if len(mark) != 1:
            raise ValueError("the tokenizer has no single id for the mark between words")
        self.mark = mark[0]

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [WORD.findall(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({w for words in split for w in words if w not in self.known})
        for at in range(0, len(new), 1000):
            self._learn(new[at : at + 1000])
        get = self.known.__getitem__
        return [b"".join(map(get, words)) for words in split]

    def _learn(self, words: list[str]) -> None:
        odd = [w for w in words if MARK in w]
        words = [w for w in words if MARK not in w]
        ids = self.tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0].ids
        ids = np.array(ids, dtype="<u4")
        ends = [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]
        start = 0
        for word, end in zip(words, ends, strict=bool(words)):
            self.known[word] = ids[start:end].tobytes()
            start = end + 1
        for word in odd:
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()


class TextEncoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __call__(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


# The encoder of this worker process and the broadcast it was made from, kept for the next task.
_encoder: tuple[int, Callable[[list[str]], list[bytes]]] | None = None


def _encoder_of(source, by_word: bool) -> Callable[[list[str]], list[bytes]]:
    global _encoder
    key = zlib.crc32(source.value.encode(), int(by_word))
    if _encoder is None or _encoder[0] != key:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoder = (key, (WordEncoder if by_word else TextEncoder)(Tokenizer.from_str(source.value)))
    return _encoder[1]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, by_word: bool = False, step: int = 256) -> DataFrame:
    """Encode ``(doc_id, text)`` into files below ``folder``; returns ``(part, path, documents, ids)`` for each file.

    Each document's ids end with ``end_id``; NULL and empty texts have only that.
    Documents are in ascending order of doc_id, NULL ids first, over the files
    in order of ``part``; equal rows are written each. ``by_word`` is right for
    tokenizers that drop white space, and faster. An attempt that fails leaves
    a file that no row names; one that is repeated writes another file.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        source = spark.sparkContext.broadcast(file.read())
    end = int(end_id).to_bytes(ID_BYTES, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_of(source, by_word)

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for at in range(0, batch.num_rows, step):
                    rows = batch.slice(at, step)
                    texts = [t or "" for t in rows.column("text").to_pylist()]
                    yield from zip(rows.column("doc_id").to_pylist(), (ids + end for ids in encoder(texts)))

        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.ids"
        store, place = open_store(folder)
        store.create_dir(place, recursive=True)
        count, ids = write_id_file(path, documents())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [count], "ids": [ids]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, F.col("doc_id").asc_nulls_first())
    ordered = ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    return stored(ordered.mapInArrow(encode, "part bigint, path string, documents bigint, ids bigint"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Rows ``(doc_id, start, n_tokens, ids_crc32)`` of all documents in ``files (part, path, ids)``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows = list(read_id_file(path))
                counts = np.array([r[1] for r in rows], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r[0] for r in rows], pa.int64()),
                        pa.array(start + np.cumsum(counts) - counts, pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array([r[2] for r in rows], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "path").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and report, from the files, where each document's ids are."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, tokenizer, fresh_subdir(spark, "token-ids"), end_id=2, by_word=True))
