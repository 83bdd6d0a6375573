"""Placing documents on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.
Shards take turns, each claiming the first free slot of its order, until the
table is full. A document's key hashes to a slot, so placement takes one lookup,
shards get equal parts, and adding or removing a shard moves few documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

SLOTS = 65_537


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The index in ``shards`` of the owner of every slot; ``slots`` must be prime and at least the number of shards."""
    if not 0 < len(shards) <= slots or len(set(shards)) != len(shards):
        raise ValueError("shards must have distinct names and be no more than the slots")
    if slots < 3 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be an odd prime")
    offset = [xxhash.xxh64_intdigest(name, seed=1) % slots for name in shards]
    stride = [xxhash.xxh64_intdigest(name, seed=2) % (slots - 1) + 1 for name in shards]
    owner = np.full(slots, -1, dtype=np.int32)
    claimed = 0
    while True:
        for shard in range(len(shards)):
            while owner[offset[shard]] >= 0:
                offset[shard] = (offset[shard] + stride[shard]) % slots
            owner[offset[shard]] = shard
            claimed += 1
            if claimed == slots:
                return owner


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``shard``, the name of the shard that holds the row's ``key``.

    Rows with equal keys share a shard, NULL keys too. An input column named
    ``shard`` is replaced. The table that is sent to every task has ``slots``
    rows, whatever the size of ``docs``.
    """
    spark = docs.sparkSession
    owners = slot_table(shards, slots)
    table = spark.createDataFrame(pa.table({"_slot": np.arange(slots, dtype=np.int32), "shard": np.array(shards)[owners]}))
    kept = [c for c in docs.columns if c != "shard"]
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    placed = docs.select(*kept).withColumn("_key_slot", slot)
    return placed.join(F.broadcast(table), F.col("_key_slot") == F.col("_slot")).select(*kept, "shard")


def shard_names(count: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, one of 256, of every document."""
    return assign_shards(read_table(spark, tables_dir, "documents").select("doc_id"), shard_names(256))
