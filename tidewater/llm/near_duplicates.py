"""Near-duplicate documents by HyperMinHash sketches and exact verification.

A document is the set of its distinct five-word shingles. Its sketch has 128
registers: the shingles fall into buckets by hash, and each bucket keeps its
least hash as a count of leading zeros and some mantissa bits. Documents that
agree on a band of registers become candidates, gathered into groups. Inside a
group, the agreement of whole sketches, corrected for chance collisions,
estimates the Jaccard similarity and leaves out documents without a near
neighbour; the rest are linked by the exact sizes of their intersections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import Texts, hashed_words, mixed, run_hashes, text_slices
from tidewater.llm.components import connected_components
from tidewater.llm.storage import stored
from tidewater.llm.words import WHITE_SPACE
from tidewater.operators.joins import bounded_broadcast
from tidewater.sources.tables import read_table

SHINGLE = 5
# A shingle is known by 52 bits: 7 name its bucket, the other 45 are ranked within it.
HASH_BITS, RANK_BITS = 52, 45
BUCKETS = 1 << (HASH_BITS - RANK_BITS)
MANTISSA_BITS = 10
# 32 bands of 4 registers: documents share none with a chance under 1e-10 at a similarity of 0.85, and of 5e-8 at 0.8.
BAND = 4
# Registers agree by chance if both leading zeros and mantissa do.
CHANCE = 2.0**-MANTISSA_BITS / 3
# How far a sketch's estimate may fall short of the similarity: over five standard deviations at 0.8.
MARGIN = 0.18
# Groups are compared in blocks of about this many documents.
BLOCK = 512
CANDIDATE_IDS = 1_000_000


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and the bounds of each text's.

    A text with fewer words than a shingle has the sequence of its words as its only one.
    """
    words = hashed_words(texts, fold_case=True)
    counts = np.diff(words.bounds)
    owner = words.texts()
    runs = run_hashes(words.hashes, SHINGLE)
    inside = owner[: len(runs)] == owner[SHINGLE - 1 :][: len(runs)]
    hashes, owner = runs[inside], owner[: len(runs)][inside]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = np.array([run_hashes(words.hashes[words.bounds[i] : words.bounds[i + 1]], counts[i])[0] for i in short], dtype=np.uint64)
    hashes = np.concatenate([hashes, mixed(whole, 1)]) >> np.uint64(64 - HASH_BITS)
    owner = np.concatenate([owner, short]).astype(np.uint64)
    keys = np.unique((owner << np.uint64(HASH_BITS)) | hashes)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), bounds


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sorted sets, one row of ``BUCKETS`` each; rows of empty sets are 0.

    An empty bucket takes the register of another, found in an order that depends
    on the bucket only, so that small sets agree as often as large ones.
    """
    n = len(bounds) - 1
    cell = np.repeat(np.arange(n), np.diff(bounds)) * BUCKETS + (hashes >> np.uint64(RANK_BITS)).astype(np.int64)
    least = np.flatnonzero(np.diff(cell, prepend=-1))  # sets are sorted, so a bucket's first hash is its least
    rank = hashes[least] & np.uint64((1 << RANK_BITS) - 1)
    length = np.frexp(rank.astype(np.float64))[1]  # exact, as ranks have fewer bits than a double's fraction
    shift = np.maximum(length - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    mantissa = (rank >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
    found = np.zeros(n * BUCKETS, dtype=np.uint16)
    found[cell[least]] = (((RANK_BITS - length + 1).astype(np.uint64) << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)
    found = found.reshape(n, BUCKETS)
    filled = found.copy()
    bucket = np.arange(BUCKETS, dtype=np.uint64)
    rows = np.flatnonzero((found == 0).any(axis=1) & (found != 0).any(axis=1))
    for turn in range(1, 10 * BUCKETS):
        if not len(rows):
            break
        # At first any bucket, in the end each in turn.
        other = (mixed(bucket, turn) if turn < 9 * BUCKETS else bucket + np.uint64(turn)) % np.uint64(BUCKETS)
        filled[rows] = np.where(filled[rows] == 0, found[rows][:, other.astype(np.int64)], filled[rows])
        rows = rows[(filled[rows] == 0).any(axis=1)]
    return filled


def _set_names(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """128-bit names of sets: equal sets have equal names; empty sets have none."""
    sums = []
    for seed in (11, 12):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes, seed), dtype=np.uint64)])
        sums.append(mixed(total[bounds[1:]] - total[bounds[:-1]], seed))
    rows = np.stack(sums, axis=1)
    return [rows[i].tobytes() if bounds[i + 1] > bounds[i] else None for i in range(len(rows))]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            hashes, bounds = shingle_sets(texts)
            sketch = registers(hashes, bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(texts.first, len(texts)),
                    batch.column("text_id").slice(texts.first, len(texts)),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array(_set_names(hashes, bounds), pa.binary()),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ],
                ["doc_id", "text_id", "n_shingles", "node", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            hashes, bounds = shingle_sets(texts)
            held = [hashes[bounds[i] : bounds[i + 1]].tobytes() for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([pa.array(_set_names(hashes, bounds), pa.binary()), pa.array(held, pa.binary())], ["node", "hashes"])


def exact_links(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets have ``100 * intersection >= percent * union``, as a square matrix.

    Only sets with an estimated neighbour are compared, by multiplying slices of
    the matrix that says which set holds which shingle.
    """
    n = len(sets)
    close = np.zeros(n, dtype=bool)
    for i in range(n):
        agree = (sketches[i] == sketches).mean(axis=1)
        estimate = (agree - CHANCE) / (1 - CHANCE)
        estimate[i] = 0
        close[i] = estimate.max(initial=0) >= percent / 100 - MARGIN
    linked = np.zeros((n, n), dtype=bool)
    kept = np.flatnonzero(close)
    if not len(kept):
        return linked
    sizes = np.array([len(sets[i]) for i in kept])
    owner = np.repeat(np.arange(len(kept)), sizes)
    _, shingle, count = np.unique(np.concatenate([sets[i] for i in kept]), return_inverse=True, return_counts=True)
    shared = count[shingle] > 1
    owner, shingle = owner[shared], (np.cumsum(count > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(kept), len(kept)), dtype=np.float32)
    for low in range(0, int(shingle.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(shingle, [low, low + 4096])
        holds = np.zeros((len(kept), 4096), dtype=np.float32)
        holds[owner[a:b], shingle[a:b] - low] = 1
        common += holds @ holds.T
    union = sizes[:, None] + sizes[None, :] - common
    linked[np.ix_(kept, kept)] = 100 * common >= percent * union
    np.fill_diagonal(linked, False)
    return linked


def _linked_blocks(percent: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").reset_index(drop=True)
        sets = [np.frombuffer(x, dtype=np.uint64) for x in group["hashes"]]
        sketches = np.stack([np.frombuffer(x, dtype=np.uint16) for x in group["sketch"]])
        linked = exact_links(sets, sketches, percent)
        # Each document is paired with the first of its component in this block only.
        label = np.arange(len(sets))
        while True:
            nearest = np.minimum(label, np.where(linked, label[None, :], len(sets)).min(axis=1))
            nearest = nearest[nearest]
            if (nearest == label).all():
                break
            label = nearest
        moved = np.flatnonzero(label != np.arange(len(sets)))
        return pd.DataFrame({"a": group["node"].to_numpy()[moved], "b": group["node"].to_numpy()[label[moved]]})

    return links


def _text_id() -> Column:
    """A name of a row's text, as ids may be missing or shared; NULL for a NULL text."""
    return F.md5(F.col("text").cast("binary"))


def _groups(docs: DataFrame, percent: int) -> DataFrame:
    """Rows ``(doc_id, text_id, n_shingles, group)`` for every row of ``docs``; those without words have no group.

    Documents with equal sets of shingles are handled as one, and large groups
    are compared block by block.
    """
    kind = "doc_id bigint, text_id string, n_shingles bigint, node binary, sketch binary"
    sketched = stored(docs.select("doc_id", "text", _text_id().alias("text_id")).mapInArrow(_sketches, kind), "sketches")
    nodes = sketched.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("sketch").alias("sketch"))
    nodes = stored(nodes, "nodes")

    width = 2 * BAND
    band = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS // BAND - 1)), lambda i: F.xxhash64(i, F.substring(F.col("sketch"), i * width + 1, F.lit(width))))
    bands = nodes.select("node", F.explode(band).alias("band"))
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").select(F.col("band").alias("_band"), "hub")
    groups = connected_components(bands.join(hubs, F.col("band") == F.col("_band")).select(F.col("hub").alias("a"), F.col("node").alias("b")))

    # Every candidate joins the comparisons of its block with each block of its group.
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).withColumnRenamed("component", "_component")
    placed = groups.join(sizes, F.col("component") == F.col("_component"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = stored(placed.select("node", "component", "blocks", own.alias("own")).join(nodes, "node"), "candidates")
    wanted, _ = bounded_broadcast(placed.select(F.col("doc_id").alias("_doc_id")).distinct(), CANDIDATE_IDS)
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left_semi").select("text")
    sets = texts.mapInArrow(_sets, "node binary, hashes binary")
    members = placed.select("node", "component", "blocks", "own", "sketch").join(sets, "node")
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    links = members.select("component", low, high, "node", "sketch", "hashes").groupBy("component", "low", "high").applyInPandas(_linked_blocks(percent), "a binary, b binary")
    linked = connected_components(links).withColumnRenamed("node", "_node")

    named = sketched.select("doc_id", "text_id", "n_shingles", "node").join(linked, F.col("node") == F.col("_node"), "left")
    return named.select("doc_id", "text_id", "n_shingles", F.coalesce("component", "node").alias("group"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Each document's component of documents linked by ``100 * intersection >= percent * union`` of shingles.

    ``docs`` has ``(doc_id, text)``; the result has ``doc_id, n_shingles,
    component_id, kept`` for every row. The component is named by its least
    doc_id, and only that document is kept; of equal rows all are. Words are
    compared with A-Z in lower case. Documents without words have no shingles,
    are linked with nothing and are kept.
    """
    named = _groups(docs, percent)
    least = named.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("_least")).withColumnRenamed("group", "_component")
    named = named.join(least, F.col("group") == F.col("_component"), "left")
    component = F.coalesce("_least", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def distinct_documents(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each near-duplicate group, with the columns of ``docs``; equal rows become one.

    A document is known by its doc_id and its text, so different texts without
    an id, or with the same one, are different documents. The one with the
    least doc_id stays, of a group without ids any one.
    """
    named = _groups(docs, percent).where("group IS NOT NULL").select("group", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id").alias("_row"))
    first = named.groupBy("group").agg(F.min("_row").alias("_first"))
    copies = named.join(first, "group").where(~F.col("_row").eqNullSafe(F.col("_first")))
    copies = stored(copies.select(F.col("_row.doc_id").alias("_copy_id"), F.col("_row.text_id").alias("_copy_text_id")).distinct(), "copies")
    copies, _ = bounded_broadcast(copies, CANDIDATE_IDS)
    # Rows without words are in no group, so only those equal in all columns are the same.
    blank = F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)) == ""
    # As JSON, columns that can't be compared, such as maps, can be.
    whole = F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"})
    rows = docs.withColumns({"_text_id": _text_id(), "_blank": F.when(blank, whole)})
    rows = rows.join(copies, F.col("doc_id").eqNullSafe(F.col("_copy_id")) & F.col("_text_id").eqNullSafe(F.col("_copy_text_id")), "left_anti")
    return rows.dropDuplicates(["doc_id", "_text_id", "_blank"]).select(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document at a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
