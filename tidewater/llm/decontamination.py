"""Finding short test items inside long documents by containment of word shingles.

Items are partitioned by size. An item's sketch is the smallest part of its
MinHash order that a document can't avoid: if a document holds at least
``containment`` of the item's shingles, at most the rest can be missing, so one
more than that many smallest hashes include a shared one. The sketch length is
set for each size partition, and a document is probed with those of its shingle
hashes that are small enough to be in a sketch. Every hit is then verified on
the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.words import let, window_hashes, windows, word_list
from tidewater.operators.joins import bounded_broadcast
from tidewater.sources.tables import read_table

SHINGLE = 5
# Sketches and item texts up to these many rows are sent whole to every task; larger ones are joined by shuffle.
SKETCH_ROWS = 2_000_000
ITEM_ROWS = 50_000


def _words(text: Column) -> Column:
    return word_list(F.lower(text))


def _width(words: Column) -> Column:
    """Words in a shingle of an item: an item of fewer than ``SHINGLE`` words is a single shingle of its own length."""
    return F.least(F.size(words), F.lit(SHINGLE))


def _shingles(words: Column, widths: Sequence[int]) -> Column:
    """The distinct shingles of a list of words as text, for each of ``widths``."""
    return F.array_distinct(F.concat(*[windows(words, w, lambda *run: F.concat_ws(" ", *run)) for w in widths]))


def _hashes(words: Column, widths: Sequence[int]) -> Column:
    return F.concat(*[window_hashes(words, w) for w in widths])


def _of_width(words: Column, widths: Sequence[int], shingled: Callable[[Column, Sequence[int]], Column]) -> Column:
    """An item's own shingles, which have one width."""
    cases = F
    for w in widths:
        cases = cases.when(_width(words) == w, shingled(words, [w]))
    return cases


def item_sketches(items: DataFrame, containment: float, widths: Sequence[int] = (SHINGLE,)) -> DataFrame:
    """Rows ``(item_id, hash)`` of every item's sketch, by size partition."""
    hashes = F.array_sort(F.array_distinct(_of_width(F.col("_words"), widths, _hashes)))
    sized = items.select("item_id", hashes.alias("_hashes")).where(F.size("_hashes") > 0)
    # Partition p holds items of up to 2**p shingles; its bound fixes the sketch length of all of them.
    bound = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("_hashes"))))
    length = F.floor(bound * F.lit(1 - containment) + F.lit(1e-9)) + 1
    return sized.select("item_id", F.explode(F.slice("_hashes", F.lit(1), length.cast("int"))).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a test item whose shingles it holds to at least ``containment``.

    ``docs`` has ``(doc_id, text)``, ``items`` has ``(item_id, text)``; the result
    ``(doc_id, item_id, n_item_shingles, n_shared)`` has each pair once. Words are
    compared in lower case. An item of one to four words is held by documents with
    the same words in a row; texts without words are in no pair. Rows that share a doc_id count as one
    document if any of them holds the item; a NULL id is an id like others.
    """
    items = items.select("item_id", _words(F.col("text")).alias("_words")).dropDuplicates()
    # Documents are cut into runs of five words, and into shorter ones only if there are such items.
    lengths = items.where(F.size("_words") > 0).select(_width(F.col("_words")).alias("w")).distinct().collect()
    widths = sorted({row.w for row in lengths}) or [SHINGLE]
    sketches = stored(item_sketches(items, containment, widths), "item-sketches")
    largest = sketches.agg(F.max("hash")).first()[0]
    if largest is None:
        largest = -(1 << 63)
    probes = docs.select("doc_id", _words(F.col("text")).alias("_words"))
    small = let(_hashes(F.col("_words"), widths), lambda h: F.filter(h, lambda x: x <= F.lit(largest)))
    probes = probes.select("doc_id", F.explode(small).alias("hash"))
    sketches, _ = bounded_broadcast(sketches, SKETCH_ROWS)
    hits = stored(probes.join(sketches, "hash").select("doc_id", "item_id").distinct(), "item-hits")

    # Only documents with a hit are read again; their texts stay where they are while the hits are few.
    found = hits.groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set(F.struct("item_id")).alias("_items"))
    found, _ = bounded_broadcast(found)
    texts = docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    texts = texts.select("doc_id", "_items", _words(F.col("text")).alias("_words"))
    texts = texts.select("doc_id", "_items", _shingles(F.col("_words"), widths).alias("_held"))
    pairs = texts.select("doc_id", "_held", F.explode("_items").alias("_item"))
    wanted = items.select(F.col("item_id").alias("_item_id"), _of_width(F.col("_words"), widths, _shingles).alias("_wanted"))
    wanted, _ = bounded_broadcast(wanted, ITEM_ROWS)
    pairs = pairs.join(wanted, F.col("_item.item_id").eqNullSafe(F.col("_item_id")))
    shared = F.size(F.array_intersect("_wanted", "_held"))
    counted = pairs.select("doc_id", F.col("_item_id").alias("item_id"), F.size("_wanted").alias("n_item_shingles"), shared.alias("n_shared"))
    enough = F.col("n_shared") >= F.col("n_item_shingles") * F.lit(containment) - F.lit(1e-9)
    best = counted.where(enough).groupBy("doc_id", "item_id").agg(F.max(F.struct("n_shared", "n_item_shingles")).alias("_best"))
    return best.select("doc_id", "item_id", F.col("_best.n_item_shingles").cast("long").alias("n_item_shingles"), F.col("_best.n_shared").cast("long").alias("n_shared"))


def clean_documents(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents that hold none of the test items, with their own columns."""
    held = contained_items(docs, items, containment).select(F.col("doc_id").alias("_doc_id")).distinct()
    held, _ = bounded_broadcast(stored(held, "contaminated"))
    return docs.join(held, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a test item of ``benchmark``, with the items and their shared shingles."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
