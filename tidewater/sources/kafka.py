"""Broker records: subscribing, decoding and dropping replayed copies.

Jobs take any DataFrame with the connector's columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), so the
same code serves a live subscription and a replay of captured records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import decode_utf8
from tidewater.operators.joins import bounded_broadcast

RECORD_KEY = ["topic", "partition", "offset"]

RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def subscription_options(
    servers: str,
    topics: Iterable[str],
    starting_offsets: str = "latest",
    group_id_prefix: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``; a topic named twice is subscribed once."""
    unique = list(dict.fromkeys(t.strip() for t in topics if t and t.strip()))
    if not unique:
        raise ValueError("at least one topic is required")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(unique),
        "startingOffsets": starting_offsets,
    }
    if group_id_prefix:
        options["groupIdPrefix"] = group_id_prefix
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_subscription(spark: SparkSession, servers: str, topics: Iterable[str], **kwargs) -> DataFrame:
    """Subscribe to topics as a stream (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**subscription_options(servers, topics, **kwargs)).load()


def in_topics(records: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Keep records of the given topics; the filter reaches the Parquet scan or the subscription."""
    if topics is None:
        return records
    unique = list(dict.fromkeys(topics))
    return records.where(F.col("topic").isin(unique))


def _row_id(records: DataFrame) -> Column:
    """A row's file and place in it, or its number if the rows don't come from files."""
    try:
        records.select("_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    return F.struct("_metadata.file_path", "_metadata.row_index")


def distinct_records(records: DataFrame, columns: list[str | Column], max_broadcast_keys: int = 2_000_000) -> DataFrame:
    """Project the columns a job needs and keep each (topic, partition, offset) once.

    Only the small record keys are shuffled: keys seen more than once are found
    with a hash aggregate over the key columns, and for those keys the first
    copy in the order of the input files is kept. When the set of repeated keys
    is within ``max_broadcast_keys`` it is broadcast, so message bodies never
    leave the task that read them and later aggregates combine map-side. Beyond
    the bound a shuffle join is used. The result does not depend on how the
    input is split.
    """
    projected = records.select(*columns)
    missing = [c for c in RECORD_KEY if c not in projected.columns]
    if missing:
        raise ValueError(f"projection must keep the record key, missing {missing}")
    numbered = records.select(*columns, _row_id(records).alias("_row"))
    repeated = (
        numbered.groupBy(*RECORD_KEY)
        .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .drop("_copies")
    )
    repeated, _ = bounded_broadcast(repeated, max_broadcast_keys)
    joined = numbered.join(repeated, RECORD_KEY, "left")
    kept = joined.where(F.col("_first").isNull() | (F.col("_row") == F.col("_first")))
    return kept.select(*projected.columns)
