"""Per-batch operators on small key-value line files built here, with expected results worked out by hand."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import bag
from tidewater.plans import landed, windows

T0 = dt.datetime(2026, 3, 2, 0, 0, 1)

# Six lines of one file, as a key-value feed would write them.
KV_LINES = ["a 100", "b 200", "c 300", "a 100", "b 500", "c 600"]


def make_lines(spark, texts, when=T0, path="/in/f1.txt"):
    rows = [(path, i + 1, when, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path STRING, line_no INT, modified TIMESTAMP, value STRING")


def test_count_tokens_and_union(spark):
    lines = make_lines(spark, KV_LINES)
    assert [tuple(r) for r in landed.batch_counts(spark, lines).collect()] == [(dt.datetime(2026, 3, 2, 0, 0, 5), 6)]
    assert landed.token_totals(lines).agg(F.sum("total")).first()[0] == 12
    assert landed.union_of(lines, lines).count() == 12


def test_prefix_is_not_equality(spark):
    lines = make_lines(spark, KV_LINES + ["a 1000", " a 100", "A 100"])
    kept = sorted(r.value for r in landed.prefixed_lines(lines, "a 100").collect())
    assert kept == ["a 100", "a 100", "a 1000"]


def test_count_by_value(spark):
    got = {(r.key, r.val): r["count"] for r in landed.batch_value_counts(make_lines(spark, KV_LINES)).collect()}
    assert got == {("a", 100): 2, ("b", 200): 1, ("c", 300): 1, ("b", 500): 1, ("c", 600): 1}


def test_self_join_gives_n_squared(spark):
    got = landed.batch_self_join(make_lines(spark, KV_LINES)).collect()
    assert len(got) == 8
    assert sum(1 for r in got if r.line == "a 100") == 4
    assert all(r.left_one == 1 and r.right_one == 1 for r in got)


def test_cogroup_keeps_repeats_and_nulls(spark):
    lines = make_lines(spark, KV_LINES + ["a x", "d"])
    got = {r.key: (r.left_vals, r.right_vals) for r in landed.batch_cogroup(lines).collect()}
    assert got["a"] == ([None, 100, 100], [None, 100, 100])
    assert got["b"] == ([200, 500], [200, 500])
    assert got["d"] == ([None], [None])


def test_fold_in_landing_order(spark):
    got = landed.batch_folds(make_lines(spark, KV_LINES)).collect()
    assert len(got) == 1
    assert got[0].folded == "****".join(KV_LINES)
    assert len(got[0].folded) == 50


def test_reduce_by_key_ignores_bad_values(spark):
    lines = make_lines(spark, ["a 1", "a x", "a 2147483648", "b", "c 3 extra", "  ", "", " a 2"])
    got = {r.key: r.total for r in landed.batch_sums(lines).collect()}
    assert got == {"a": 1, "b": None, "c": 3, "": None}


def test_quarantine_reasons_cover_every_line(spark):
    # Deliberately malformed lines, made up for this test.
    texts = ["k 1", "k", "", " ", " 5", "k x", "k 1e3", "\tk\t7", "K 1 2"]
    lines = make_lines(spark, texts)
    accepted, rejected = landed.parse_with_quarantine(lines)
    reasons = {r.raw: r.reason for r in rejected.collect()}
    assert sorted((r.key, r.val) for r in accepted.collect()) == [("K", 1), ("k", 1)]
    assert reasons == {
        "k": "missing field",
        "": "missing field",
        " ": "missing field",
        " 5": "empty key",
        "k x": "bad integer",
        "k 1e3": "bad integer",
        "\tk\t7": "missing field",
    }
    assert accepted.count() + rejected.count() == len(texts)


def test_blocklist_matches_whole_trimmed_lines(spark):
    lines = make_lines(spark, ["a", " a\0", "a 1", "A", "b  "])
    entries = spark.createDataFrame([("a",), ("b ",), ("",), ("A",)], "entry STRING")
    counts = {r.entry: r.matches for r in landed.blocklist_counts(lines, entries).collect()}
    assert counts == {"a": 2, "b ": 0, "": 0, "A": 1}


def test_first_landing_keeps_the_earliest_copy(spark):
    first = make_lines(spark, ["k 1", "k 2"], when=T0)
    again = make_lines(spark, ["k 9", "k 9"], when=T0 + dt.timedelta(minutes=5))
    got = landed.pairs(landed.first_landing(first.unionByName(again))).collect()
    assert sorted((r.line_no, r.val) for r in got) == [(1, 1), (2, 2)]


def gap_stream(spark):
    # Batches of 10 s: batch 1 holds x, x, y; batch 2 holds x; batches 3 and 4 are empty.
    base = dt.datetime(2026, 3, 2, 0, 0, 10)
    rows = [("/in/1", 1, base, "x"), ("/in/1", 2, base, "x"), ("/in/1", 3, base, "y"),
            ("/in/2", 1, base + dt.timedelta(seconds=10), "x"),
            ("/in/3", 1, base + dt.timedelta(seconds=40), "z")]
    return spark.createDataFrame(rows, "path STRING, line_no INT, modified TIMESTAMP, value STRING")


def test_window_counts_fill_gaps(spark):
    got = [r["count"] for r in windows.window_token_counts(spark, gap_stream(spark), 20, 10).orderBy("window_end").collect()]
    assert got == [3, 4, 1, 0, 1, 1]


def test_zero_rows_for_seen_tokens(spark):
    got = windows.window_key_sums_with_zeros(spark, gap_stream(spark), 20, 10)
    by_token = {}
    for r in got.orderBy("window_end").collect():
        by_token.setdefault(r.token, []).append(r.total)
    assert by_token == {"x": [2, 3, 1, 0, 0, 0], "y": [1, 1, 0, 0, 0, 0], "z": [1, 1]}


def results(df, step):
    return [json.loads(r.result) for r in df.where(F.col("step") == step).collect()]


def test_zero_rows_are_filled_in_by_many_tasks_without_a_join(spark, monkeypatch):
    whole = windows.window_key_sums_with_zeros(spark, gap_stream(spark), 20, 10)
    assert "Join" not in whole._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(windows, "FILLED_ROWS", 2)
    parts = windows.window_key_sums_with_zeros(spark, gap_stream(spark), 20, 10, span=2)
    assert parts.rdd.getNumPartitions() > 1
    assert bag(parts.collect()) == bag(whole.collect())


def test_whole_jobs_return_the_rows_of_every_step(spark, tmp_path):
    lines = [("f", i, T0, v) for i, v in enumerate(["a 100", "b 200", "c 300", "a 100", "b 500", "c 600"], 1)]
    spark.createDataFrame(lines, "path STRING, line_no INT, modified TIMESTAMP, value STRING").write.parquet(f"{tmp_path}/dropped_lines.parquet")
    job = landed.keyed_line_stream_ops(spark, str(tmp_path)).cache()
    assert {r["key"]: r["total"] for r in results(job, "reduce_by_key")} == {"a": 200, "b": 700, "c": 900}
    assert [r["folded"] for r in results(job, "fold")] == ["a 100****b 200****c 300****a 100****b 500****c 600"]
    assert [r["count"] for r in results(job, "count")] == [6]
    assert len(results(job, "self_join")) == 2 * 2 + 4 and len(results(job, "union")) == 12
    spread = results(job, "repartition")
    assert len(spread) == 6 and {r["partitions"] for r in spread} == {len({r["partition"] for r in spread})}
    assert {r["token"]: r["total"] for r in results(job, "running_totals")}["a"] == 2
    job = windows.window_operators_job(spark, str(tmp_path)).cache()
    assert [r["count"] for r in results(job, "count")] == [12, 12, 12]
    assert sorted(r["total"] for r in results(job, "reduce_by_key_until_gone") if r["token"] == "a") == [0, 2, 2]


def test_lines_are_spread_and_shown_in_part(spark):
    lines = make_lines(spark, [f"k {i}" for i in range(400)])
    spread = landed.spread_batches(lines, partitions=8).collect()
    assert sorted(r.line_no for r in spread) == list(range(1, 401)) and {r.partitions for r in spread} == {8}
    held = Counter(r.partition for r in spread)
    assert set(held) == set(range(8)) and max(held.values()) <= 2 * min(held.values())
    shown = Counter(r.partition for r in landed.spread_batches(lines, partitions=8, show=16).collect())
    assert shown == {p: 2 for p in range(8)}


def test_folds_join_the_blocks_of_long_files_in_order(spark, monkeypatch):
    lines = make_lines(spark, [f"w{i}" for i in range(2500)]).repartition(7)
    assert [r.folded for r in landed.batch_folds(lines).collect()] == ["****".join(f"w{i}" for i in range(2500))]
    folds = windows.window_folds(lines).collect()
    assert {(r.tokens, r.total) for r in folds} == {("**".join(f"w{i}" for i in range(2500)), 2500)} and len(folds) == 3


def test_rows_of_the_windowed_count(spark):
    lines = make_lines(spark, ["a b"]).unionByName(make_lines(spark, ["c"], T0 + dt.timedelta(seconds=40), "/in/f2.txt"))
    rows = windows.rows_per_end(windows.window_token_counts(spark, lines)).collect()
    ends = [T0.replace(second=0) + dt.timedelta(seconds=s) for s in range(5, 60, 5)]
    assert sorted(map(tuple, rows)) == [(end, 1) for end in ends]
