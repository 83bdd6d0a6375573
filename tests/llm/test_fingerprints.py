"""Fingerprints: equal texts, shared passages at any offset, and odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.fingerprints import FIRST_LEVEL, fingerprint, fingerprints_of, likeness, likeness_of, parse_level


def words(draw, count):
    return " ".join("".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 9))) for _ in range(count))


def phrases(text, level=FIRST_LEVEL):
    symbols, first = np.frombuffer(text.encode(), np.uint8), np.array([0])
    for _ in range(level):
        symbols, first = parse_level(symbols, first)
    return symbols.tolist()


def test_a_passage_has_the_same_phrases_wherever_it_stands():
    draw = random.Random(1)
    passage = words(draw, 80)
    own = phrases(passage)
    for start in ("", "a", "xy z", words(draw, 30)):
        inside = phrases(f"{start}{passage}{words(draw, 20)}")
        missing = [p for p in own if p not in set(inside)]
        assert len(missing) <= 8 < len(own) // 4


def test_likeness_follows_the_shared_share_of_texts():
    draw = random.Random(2)
    for kept in (0.25, 0.5, 0.9):
        errors = []
        for _ in range(30):
            text, other = words(draw, 300), words(draw, 300)
            mixed = text[: int(len(text) * kept)] + other[int(len(other) * kept) :]
            a, b, c = fingerprints_of([text, mixed, other])
            errors.append(likeness_of([a], [b])[0] - kept / (2 - kept))
            assert likeness_of([a], [c])[0] < 0.1
        assert abs(sum(errors) / len(errors)) < 0.06


def test_fingerprints_do_not_depend_on_other_texts():
    draw = random.Random(4)
    texts = ["", "a", "aa", "aaa", "ab", "ba", "a" * 5000, "ab" * 3000, "漢字", "\x00", "\n", words(draw, 60_000)]
    texts += [words(draw, draw.randint(1, 50)) for _ in range(40)]
    together = fingerprints_of(texts)
    assert together == [fingerprints_of([t])[0] for t in texts]
    assert len(set(together)) == len(set(texts)) and len(set(map(len, together))) == 1


def test_columns(spark):
    rows = [(1, "same text", "same text"), (2, None, ""), (3, "one", None), (4, "", "x")]
    df = spark.createDataFrame(rows, "id int, a string, b string").select("id", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    assert {r.id: r.near for r in df.select("id", likeness("a", "b").alias("near")).collect()} == {1: 1.0, 2: 1.0, 3: 0.0, 4: 0.0}
    assert df.select(likeness("a", F.lit(None).cast("string"))).first()[0] is None
    assert df.where("id < 0").select(likeness("a", "b")).count() == 0
