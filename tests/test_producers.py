"""Jobs over the producers of broker records, against plain Python and reference SQL."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.compare import bag, duck, duck_rows
from tidewater.plans import landed, producers
from tidewater.sources.kafka import RECORD_SCHEMA
from tidewater.sources.tables import read_table_stream
from tidewater.streaming import joins, producers as streams
from tidewater.streaming.queries import finish

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def made_up_records(count=400):
    """Records made up for the test: few keys, equal times, tombstones, late and repeated records."""
    draw, offsets, rows = random.Random(9), defaultdict(int), []
    for _ in range(count):
        topic, partition = draw.choice(["alerts", "messages", "messages"]), draw.randrange(2)
        offsets[topic, partition] += draw.choice([1, 1, 3])
        key = draw.choice([None, b"", b"hot", b"hot", b"Hot", b"k1", b"k2", b"k3"])
        value = draw.choice([None, b"", f"text {draw.randrange(50)}".encode()])
        at = START + dt.timedelta(minutes=draw.choice([10, 20]) * draw.randrange(60), seconds=draw.choice([0, 0, 1]))
        rows.append((key, value, topic, partition, offsets[topic, partition], at, 0))
    return rows


@pytest.fixture(scope="module")
def records():
    return made_up_records()


def land_in_parts(spark, scratch, rows, run, parts=3):
    """Let a stream read the rows in parts, some of them twice, with a restart before each part."""
    rows = random.Random(4).sample(rows, len(rows))
    for i in range(parts):
        part = rows[i::parts] + rows[: len(rows) // 5]
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/kafka_records.parquet")
        finish(run(lambda: read_table_stream(spark, scratch, "kafka_records"), f"{scratch}/out", f"{scratch}/ckpt"))


def text(raw):
    return None if raw is None else raw.decode()


def test_context_of_alerts(spark, records):
    found = producers.alert_contexts(spark.createDataFrame(records + records[::3], RECORD_SCHEMA)).collect()
    expected = []
    for key, value, topic, partition, offset, at, _ in records:
        if topic == "alerts":
            near = [
                (m[5], m[3], m[4], text(m[1])) for m in records
                if m[2] == "messages" and key is not None and m[0] == key and m[1] is not None and dt.timedelta(0) <= at - m[5] <= dt.timedelta(hours=1)
            ]
            m = max(near, default=(None,) * 4)
            expected.append((partition, offset, at, text(key), text(value), m[1], m[2], m[0], m[3]))
    assert sum(e[8] is None for e in expected) < len(expected) - 20
    assert bag(found) == bag(expected)


def test_context_matches_reference_sql(spark, data_root):
    for folder in ("odd", "sf0.01"):
        found = producers.alerts_with_context(spark, f"{data_root}/{folder}").select("partition", "offset", "message_partition", "message_offset")
        assert bag(found.collect()) == bag(duck_rows(duck(f"{data_root}/{folder}"), producers.ALERT_CONTEXTS_SQL))


def test_latest_values_ignore_replays_and_keep_deletions(spark, records, scratch):
    land_in_parts(spark, scratch, records, lambda read, out, ckpt: streams.latest_values(read(), out, ckpt, available_now=True))
    newest = {}
    for key, value, topic, partition, offset, at, _ in sorted(records, key=lambda r: r[4]):
        if key is not None:
            newest[topic, partition, key] = (topic, partition, text(key), text(value), offset, at)
    assert any(row[3] is None for row in newest.values())
    assert bag(streams.read_latest_values(spark, f"{scratch}/out").collect()) == bag(r for r in newest.values() if r[3] is not None)


def test_sessions_of_producers(spark, records, scratch):
    land_in_parts(spark, scratch, records, lambda read, out, ckpt: streams.producer_activity(read(), out, ckpt, available_now=True))
    times, expected = defaultdict(list), []
    for key, _, topic, _, _, at, _ in records:
        if key is not None:
            times[text(key)].append((at, topic == "alerts"))
    for key, events in times.items():
        session = []
        for event in [*sorted(events), None]:
            if session and (event is None or event[0] - session[-1][0] > dt.timedelta(minutes=30)):
                expected.append((key, session[0][0], session[-1][0], len(session), sum(alert for _, alert in session)))
                session = []
            session.append(event)
    assert len(expected) > len(times)
    assert bag(streams.read_sessions(spark, f"{scratch}/out").collect()) == bag(expected)


def test_sessions_match_reference_sql(spark, sf001):
    assert bag(streams.replay_producer_activity(spark, sf001).collect()) == bag(duck_rows(duck(sf001), producers.PRODUCER_ACTIVITY_SQL))


def test_stream_join_equals_batch_join_after_a_restart(spark, sf001, scratch):
    lines = landed.landed_lines(spark, sf001)
    half = "pmod(hash(path), 2)"
    for part in (0, 1):
        lines.where(f"{half} = {part}").coalesce(1).write.mode("append").parquet(f"{scratch}/dropped_lines.parquet")
        pairs = joins.joined_batches(read_table_stream(spark, scratch, "dropped_lines"), delay="30 days")
        writer = pairs.writeStream.format("parquet").option("path", f"{scratch}/pairs").option("checkpointLocation", f"{scratch}/ckpt")
        finish(writer.trigger(availableNow=True).start())
    found = spark.read.schema(joins.BATCH_PAIRS_SCHEMA).parquet(f"{scratch}/pairs")
    assert bag(found.collect()) == bag(landed.batch_self_join(lines).collect())
