"""Jobs that follow the producers of broker records: what led up to alerts, and when they were active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import decode_utf8
from tidewater.operators.asof import latest_before
from tidewater.sources.kafka import RECORD_KEY, distinct_records, in_topics
from tidewater.sources.tables import read_table


def alert_contexts(records: DataFrame, seconds: int = 3600) -> DataFrame:
    """Each alert with the last message that its producer sent in the ``seconds`` before it.

    Only offsets and times are sorted. The bodies of the messages found are looked
    up by their offsets afterwards.
    """
    columns = [*RECORD_KEY, "timestamp", "key", "value"]
    alerts = distinct_records(in_topics(records, ["alerts"]), columns)
    alerts = alerts.select("partition", "offset", "timestamp", decode_utf8("key").alias("key"), decode_utf8("value").alias("alert"))
    messages = distinct_records(in_topics(records, ["messages"]), columns).where("value IS NOT NULL")
    times = messages.select("partition", "offset", "timestamp", decode_utf8("key").alias("key"))
    found = latest_before(alerts, times, "key", "timestamp", seconds, ["partition", "offset"], ["partition", "offset", "timestamp"])
    found = found.select(
        "partition", "offset", "timestamp", "key", "alert",
        F.col("latest.partition").alias("message_partition"), F.col("latest.offset").alias("message_offset"), F.col("latest.timestamp").alias("message_timestamp"),
    )
    bodies = messages.select(F.col("partition").alias("message_partition"), F.col("offset").alias("message_offset"), decode_utf8("value").alias("message"))
    return found.join(bodies, ["message_partition", "message_offset"], "left").select(*found.columns, "message")


def activity_pieces(records: DataFrame, seconds: int = 1800) -> DataFrame:
    """``key, slice, first, last, records, alerts``: each producer's records, put together by slices of ``seconds``.

    Two neighbours in one slice are never further apart than ``seconds``, so a slice
    is one piece of a session, and a hot producer has as many rows left as slices.
    """
    keyed = records.select("topic", "timestamp", decode_utf8("key").alias("key")).where("key IS NOT NULL")
    return keyed.groupBy("key", F.floor(F.unix_micros("timestamp") / (int(seconds) * 1_000_000)).alias("slice")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("topic") == "alerts").alias("alerts"),
    )


def sessions_of(pieces: DataFrame, seconds: int = 1800) -> DataFrame:
    """``key, session_start, session_end, records, alerts``: a producer's pieces, parted where it was silent for over ``seconds``."""
    sums = [F.sum(c).alias(c) for c in ("records", "alerts")]
    pieces = pieces.groupBy("key", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums)
    order = Window.partitionBy("key").orderBy("slice")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begins = F.when(silence <= int(seconds) * 1_000_000, 0).otherwise(1)
    sessions = pieces.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order)).groupBy("key", "_session")
    return sessions.agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), *sums).drop("_session")


def alerts_with_context(spark: SparkSession, tables_dir: str, seconds: int = 3600) -> DataFrame:
    """Each alert with the last message of its producer in the hour before it."""
    return alert_contexts(read_table(spark, tables_dir, "kafka_records"), seconds)


# Reference SQL (DuckDB dialect). Texts are given as bytes, since DuckDB can't decode invalid UTF-8.
ALERT_CONTEXTS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, key, value FROM kafka_records)
SELECT a."partition", a."offset", m."partition" AS message_partition, m."offset" AS message_offset
FROM (SELECT * FROM r WHERE topic = 'alerts') a
LEFT JOIN LATERAL (
  SELECT * FROM r WHERE topic = 'messages' AND r.key = a.key AND value IS NOT NULL
    AND r.ts <= a.ts AND r.ts >= a.ts - INTERVAL 3600 SECOND
  ORDER BY r.ts DESC, r."partition" DESC, r."offset" DESC LIMIT 1
) m ON true
"""

PRODUCER_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") AS us, key FROM kafka_records WHERE key IS NOT NULL),
b AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY key ORDER BY us) <= 1800000000 THEN 0 ELSE 1 END AS begins FROM r),
s AS (SELECT *, sum(begins) OVER (PARTITION BY key ORDER BY us, begins DESC, topic, "partition", "offset") AS session FROM b)
SELECT decode(key) AS key, make_timestamp(min(us)) AS session_start, make_timestamp(max(us)) AS session_end, count(*) AS records,
       count(*) FILTER (WHERE topic = 'alerts') AS alerts
FROM s GROUP BY key, session
"""
