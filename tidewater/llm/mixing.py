"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

The mix is measured in words. Each source gets a target from its weight, the
targets are apportioned in whole blocks by highest quotients, and every source
is cut into shards of similar size whose documents stand in seeded order. A
shard's quota of blocks is taken as one run round that ring of documents, from
a seeded start: almost every document is taken whole, once or twice, or not at
all, and only those at the ends of a run in part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.words import word_count
from tidewater.operators.joins import bounded_broadcast
from tidewater.sources.tables import read_table

BLOCK_WORDS = 16
SHARD_WORDS = 1 << 17


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``(source, source_size)`` gains ``target``.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    ``share`` times all words by weight. A target stops at ``most`` times its
    source's size, and what it can't take is shared among the others by weight
    until no target is above. Sources that stop are those with the smallest
    room for their weight, so one pass over the sources in that order finds them.
    The table has one row for each source of the mix.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights)))
    weighed = weighed.withColumn("_room", F.col("source_size") * F.lit(float(most)))
    by_room = Window.orderBy(F.col("_room") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("_room").over(before), F.lit(0.0))
    # The part per unit of weight if every source before this one has stopped.
    weighed = weighed.withColumn("_part", left / F.sum("_weight").over(after))
    weighed = weighed.withColumn("_stops", F.col("_part") * F.col("_weight") >= F.col("_room"))
    level = F.max(F.when(~F.col("_stops"), F.col("_part"))).over(whole)
    target = F.when(F.col("_stops"), F.col("_room")).otherwise(level * F.col("_weight"))
    return weighed.select("source", "source_size", target.alias("target"))


def apportion(targets: DataFrame, block_words: int) -> DataFrame:
    """Give sources whole blocks by the highest quotients target / (2 * blocks held + 1): adds ``blocks``.

    Rounding every target to whole blocks is the apportionment for some number
    of seats; the few seats by which its sum is off are then given to the
    highest open quotients, or taken back from the lowest that were served.
    """
    shares = targets.withColumn("_exact", F.col("target") / block_words).withColumn("_blocks", F.round("_exact").cast("long"))
    total = shares.agg(F.round(F.sum("_exact")).cast("long") - F.sum("_blocks")).first()[0] or 0
    if not total:
        return shares.withColumnRenamed("_blocks", "blocks").drop("_exact")
    step = F.explode(F.sequence(F.lit(0), F.lit(abs(total) - 1)))
    seat = F.col("_blocks") + F.col("_step") if total > 0 else F.col("_blocks") - F.col("_step") - 1
    quotient = F.col("_exact") / (2 * seat + 1)
    seats = shares.select("source", "_exact", "_blocks", step.alias("_step")).where(seat >= 0)
    order = quotient.desc() if total > 0 else quotient.asc()
    changed = seats.orderBy(order, F.col("source").asc_nulls_last()).limit(abs(total)).groupBy("source").count()
    off = changed.select(F.col("source").alias("_source"), (F.col("count") * (1 if total > 0 else -1)).alias("_off"))
    joined = shares.join(off, shares["source"].eqNullSafe(off["_source"]), "left")
    return joined.withColumn("blocks", F.col("_blocks") + F.coalesce("_off", F.lit(0))).drop("_exact", "_blocks", "_source", "_off")


def _overlap(start: Column, end: Column, low: Column, high: Column) -> Column:
    return F.greatest(F.least(end, high) - F.greatest(start, low), F.lit(0))


def mix(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to documents ``(doc_id, text, source, ...)``.

    ``taken`` counts the words that the mix takes from a document, repeats
    included: 0 to ``most`` times its size. Documents without words have size
    and ``taken`` 0; a NULL source is a source of its own; equal rows are
    documents of their own; an empty table gives an empty result. The choice
    depends on ids, sizes and ``seed`` only, so that a rerun agrees. Input
    columns named as the new ones are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    sized = docs.withColumn("size", word_count(F.col("text")))
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    quotas = apportion(source_targets(sources, weights, share, most), block_words)
    quotas, _ = bounded_broadcast(quotas.withColumnsRenamed({"source": "_source", "blocks": "_blocks"}))
    rows = sized.join(quotas, sized["source"].eqNullSafe(quotas["_source"]), "left").drop("_source")

    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    rows = rows.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size"))
    rows = rows.withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), shards))
    shard = Window.partitionBy("source", "_shard")
    line = shard.orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"_end": F.sum("size").over(line), "_length": F.sum("size").over(shard)})

    # One divisor serves all shards of a source: each gets its share of the blocks, rounded, as words of its ring.
    quota = F.round(F.col("_blocks") * F.col("_length") / F.greatest("source_size", F.lit(1))) * block_words
    rows = rows.withColumn("_quota", F.least(quota, F.col("_length") * most).cast("long"))
    ring = F.greatest("_length", F.lit(1))
    turns, rest = F.floor(F.col("_quota") / ring), F.col("_quota") % ring
    blocks = F.ceil(ring / block_words)
    first = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "_shard"), blocks) * block_words
    start, end = F.col("_end") - F.col("size"), F.col("_end")
    run = _overlap(start, end, first, first + rest) + _overlap(start, end, first - F.col("_length"), first + rest - F.col("_length"))
    taken = F.when(F.col("size") == 0, F.lit(0)).otherwise(turns * F.col("size") + run)
    return rows.withColumn("taken", taken.cast("long")).select(*docs.columns, "size", "source_size", "target", "taken")


def mixed_copies(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: each row as often as the mix takes it, to the nearest whole number.

    Columns are those of ``docs``. Documents without words are not taken.
    """
    taken = mix(docs, **options)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(0)
    repeated = taken.withColumn("_copies", copies).where(F.col("_copies") > 0)
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 5, 2, 1 in turn, takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
