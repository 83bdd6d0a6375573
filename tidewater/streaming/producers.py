"""Streams that follow the producers of broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import decode_utf8
from tidewater.plans.producers import activity_pieces, sessions_of
from tidewater.session import fresh_subdir
from tidewater.sources.kafka import RECORD_KEY, in_topics
from tidewater.sources.tables import read_table_stream
from tidewater.streaming.joins import cogrouped
from tidewater.streaming.queries import finish, start
from tidewater.streaming.seen_offsets import SeenOffsets
from tidewater.streaming.sinks import last_written, read_batches, write_batch_parquet

VALUES_SCHEMA = "topic STRING, partition INT, key STRING, offset BIGINT, timestamp TIMESTAMP, value STRING"


def _newest(records: DataFrame) -> DataFrame:
    """Each key's record with the greatest offset, a NULL value included."""
    newest = F.max(F.struct("offset", "timestamp", "value")).alias("_newest")
    return records.groupBy("topic", "partition", "key").agg(newest).select("topic", "partition", "key", "_newest.*")


def latest_values(records: DataFrame, folder: str, checkpoint: str, seconds: int = 10, available_now: bool = False) -> StreamingQuery:
    """Keep the current value of every key of each topic partition; read the table with :func:`read_latest_values`.

    The stream's state holds the record with the greatest offset. One without a value
    stays there as the mark of a deleted key, so records that are replayed or read
    late bring nothing back. A micro-batch writes the keys that it touched.
    """
    keyed = records.withColumn("key", decode_utf8("key")).where("key IS NOT NULL")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_parquet(batch.withColumn("value", decode_utf8("value")), folder, batch_id)

    return start(_newest(keyed), process, checkpoint, seconds, available_now, output_mode="update")


def read_latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """``topic, partition, key, value, offset, timestamp`` of every key that isn't deleted."""
    rows = _newest(read_batches(spark, folder, VALUES_SCHEMA)).where("value IS NOT NULL")
    return rows.select("topic", "partition", "key", "value", "offset", "timestamp")


SIDES_SCHEMA = "hour_start TIMESTAMP, key STRING, alerts ARRAY<STRING>, messages ARRAY<STRING>"


def hourly_sides(alerts: DataFrame, messages: DataFrame, folder: str, checkpoint: str, seconds: int = 3600, available_now: bool = False) -> StreamingQuery:
    """Lay each producer's alerts and messages of an hour side by side (``SIDES_SCHEMA``), from two record streams.

    Late records are added to the hour of their own timestamp. A micro-batch writes
    the hours and keys that it touched, with their full lists.
    """

    def texts(records: DataFrame) -> DataFrame:
        hour = F.window("timestamp", f"{int(seconds)} seconds").start.alias("hour_start")
        kept = records.where("key IS NOT NULL AND value IS NOT NULL")
        return kept.select(hour, decode_utf8("key").alias("key"), "timestamp", "partition", "offset", decode_utf8("value").alias("value"))

    both = cogrouped(texts(alerts), texts(messages), ["hour_start", "key"], ["timestamp", "partition", "offset"], "value")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_parquet(batch, folder, batch_id)

    both = both.withColumnsRenamed({"left": "alerts", "right": "messages"})
    return start(both, process, checkpoint, seconds, available_now, output_mode="update")


PIECES_SCHEMA = "key STRING, slice BIGINT, first TIMESTAMP, last TIMESTAMP, records BIGINT, alerts BIGINT"


def producer_activity(records: DataFrame, folder: str, checkpoint: str, silence: int = 1800, seconds: int = 60, available_now: bool = False) -> StreamingQuery:
    """Write what each micro-batch adds to the producers' activity; :func:`read_sessions` puts it together.

    A late record may thus still join two sessions into one.
    """
    seen = SeenOffsets(f"{checkpoint}/seen-offsets")

    def process(batch: DataFrame, batch_id: int) -> None:
        with seen.new_records(batch, batch_id) as fresh:
            write_batch_parquet(activity_pieces(fresh, silence), folder, batch_id)

    return start(records.select(*RECORD_KEY, "timestamp", "key"), process, checkpoint, seconds, available_now)


def read_sessions(spark: SparkSession, folder: str, silence: int = 1800) -> DataFrame:
    """``key, session_start, session_end, records, alerts``: sessions parted by over ``silence`` seconds without a record."""
    return sessions_of(read_batches(spark, folder, PIECES_SCHEMA), silence)


# Replays of a tables folder through the streams.


def replay_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = fresh_subdir(spark, "latest-values")
    records = read_table_stream(spark, tables_dir, "kafka_records")
    finish(latest_values(records, folder, fresh_subdir(spark, "latest-values-checkpoint"), available_now=True))
    return read_latest_values(spark, folder)


def replay_hourly_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = fresh_subdir(spark, "hourly-sides")
    alerts, messages = (in_topics(read_table_stream(spark, tables_dir, "kafka_records"), [topic]) for topic in ("alerts", "messages"))
    finish(hourly_sides(alerts, messages, folder, fresh_subdir(spark, "hourly-sides-checkpoint"), available_now=True))
    return last_written(spark, folder, SIDES_SCHEMA, ["hour_start", "key"])


def replay_producer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = fresh_subdir(spark, "producer-activity")
    records = read_table_stream(spark, tables_dir, "kafka_records")
    finish(producer_activity(records, folder, fresh_subdir(spark, "producer-activity-checkpoint"), available_now=True))
    return read_sessions(spark, folder)
