"""Corpus jobs against brute-force versions, on small texts made up for the tests."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from tidewater.llm import decontamination, language_model, licences, mixing, near_duplicates, quality, repeated_bytes, repeated_words, sharding, storage, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, shard string"


def made_up_texts() -> list:
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß漢") for _ in range(draw.randint(1, 7)))
    texts = [" ".join(word() for _ in range(draw.choice([1, 4, 5, 40, 90, 300]))) for _ in range(60)]
    passage = " ".join(word() for _ in range(60))
    texts += [f"{t[:40]} {passage}\n{t[-50:]}" for t in texts[:12]]
    near = passage.split() * 2
    for i in range(6):
        near = [*near[: 9 * i], word(), *near[9 * i + 1 :]]
        texts.append("\t".join(near))
    return texts + [None, "", " \n\t ", "One", "One", passage, passage, "ab " * 400, "x" * 5000, f"{passage.upper()} \x01 it's"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def removed(symbols, length, repeats):
    gone = [False] * len(symbols)
    for k in range(len(symbols) - length + 1):
        if repeats(symbols[k : k + length]):
            gone[k : k + length] = [True] * length
    return gone


def test_bytes_of_earlier_documents_are_found(docs, texts):
    found = {r.doc_id: bytes(r.spans or b"") for r in repeated_bytes.earlier_byte_spans(docs).collect()}
    seen = set()
    for i, text in texts.items():
        data = (text or "").encode()
        expected = removed(data, 50, seen.__contains__)
        assert repeated_bytes.covered(found[i], len(data)).tolist() == expected, i
        seen |= {data[k : k + 50] for k in range(len(data) - 49)}


def test_passages_found_elsewhere_are_found(docs, texts):
    found = {r.doc_id: bytes(r.spans or b"") for r in repeated_words.repeated_passage_spans(docs).collect()}
    words = {i: tuple(WORD.findall(t or "")) for i, t in texts.items()}
    count = Counter(w[k : k + 35] for w in words.values() for k in range(len(w) - 34))
    for i, w in words.items():
        assert repeated_words.covered(found[i], len(w)).tolist() == removed(w, 35, lambda x: count[x] > 1), i


def test_near_duplicates_match_all_pairs(docs, texts):
    lower = {i: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in lower.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    for row in near_duplicates.near_duplicates(docs).collect():
        expected = component[row.doc_id]
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), expected, expected == row.doc_id)


def test_the_pipeline_links_documents_from_a_similarity_of_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    close, apart = [*words[:94], *[f"x{i}" for i in range(10)]], [*words[:90], *[f"y{i}" for i in range(14)]]  # 90 of 110 and 86 of 114 shingles
    rows = [(i, " ".join(w)) for i, w in enumerate([words, close, apart])]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {0, 2}


def test_documents_with_missing_or_shared_ids_are_told_apart_by_text(spark):
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    near = text("a") + " more"
    rows = [(None, text("a"), "s"), (None, near, "s"), (None, text("b"), "s"), (1, text("c"), "s"), (2, text("c"), "s"), (2, text("d"), "s"), (2, text("e"), "s"), (2, text("e"), "s")]
    rows += [(None, None, "s"), (None, None, "t"), (None, None, "t"), (None, "", "s")]
    kept = [tuple(r) for r in near_duplicates.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    sure = {(None, text("b"), "s"), (1, text("c"), "s"), (2, text("d"), "s"), (2, text("e"), "s"), (None, None, "s"), (None, None, "t"), (None, "", "s")}
    assert len(kept) == len(sure) + 1 and set(kept) - sure in ({rows[0]}, {rows[1]})


def test_mix_reaches_targets_and_agrees_with_itself(docs, texts):
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    assert set(mixed.columns) == {*docs.columns, "source_size", "target", "taken"}
    assert sum(r.size for r in rows) == sum(len(WORD.findall(t or "")) for t in texts.values())
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK_WORDS
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in mixing.mix(docs.repartition(2)).collect())


def test_blocks_go_to_the_highest_quotients(spark):
    targets = {"a": 530.0, "b": 240.0, "c": 230.0, "d": 7.0}
    held = dict.fromkeys(targets, 0)
    for _ in range(round(sum(targets.values()) / 10)):
        held[max(targets, key=lambda s: targets[s] / (2 * held[s] + 1))] += 1
    table = spark.createDataFrame([(s, 1000, t) for s, t in targets.items()], "source string, source_size long, target double")
    assert {r.source: r.blocks for r in mixing.apportion(table, 10).collect()} == held


def test_measures_and_cascade(docs, texts):
    rows = quality.with_measures(docs).collect()
    for row in rows:
        words = WORD.findall(texts[row.doc_id] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        lines = [line for line in (texts[row.doc_id] or "").split("\n") if WORD.search(line)]
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", texts[row.doc_id] or "")), len(lines) - len(set(lines)))
    verdicts = {r.doc_id: r.failed_rule for r in quality.judge(docs).collect()}
    assert all((verdicts[r.doc_id] is not None) for r in rows if r.n_words < 50 or r.n_repeat_words * 2 > r.n_words)


def test_items_inside_documents_are_found(spark, docs, texts):
    item = " ".join(WORD.findall(texts[60])[12:40]).upper()
    items = spark.createDataFrame([(1, item), (2, "none of these words are in any text here"), (3, None), (4, "too short")], "item_id long, text string")
    shingles = lambda t: {tuple(t.lower().split()[k : k + 5]) for k in range(len(t.split()) - 4)}
    wanted = shingles(item)
    expected = {i for i, t in texts.items() if len(wanted & shingles(t or "")) >= 0.8 * len(wanted)}
    found = decontamination.contained_items(docs, items).collect()
    assert expected and {(r.doc_id, r.item_id) for r in found} == {(i, 1) for i in expected}
    assert {r.doc_id for r in decontamination.clean_documents(docs, items).collect()} == set(texts) - expected


def test_items_of_one_to_four_words_are_found(spark):
    texts = {1: "Xyzzy", 2: "say plugh twice", 3: "plugh say", 4: None, 5: "", 6: "a b c d e f", 7: "a b c d", 8: "the long item has six words here"}
    items = {1: "xyzzy", 2: "Say plugh", 3: "b c d e", 4: "", 5: None, 6: "long item has six words here"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.contained_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.n_item_shingles, r.n_shared) for r in found) == [(1, 1, 1, 1), (2, 2, 1, 1), (6, 3, 1, 1), (8, 6, 2, 2)]
    assert decontamination.contained_items(docs.limit(0), docs.selectExpr("doc_id AS item_id", "text")).count() == 0
    assert decontamination.contained_items(docs, docs.selectExpr("doc_id AS item_id", "text").limit(0)).count() == 0


def test_columns_with_names_that_jobs_use_are_kept(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = spark.sql("SELECT 1L AS doc_id, :text AS text, 's' AS source, 7 AS blocks, 'mine' AS failed_rule, map('k', 1) AS tags", args={"text": text})
    blank = rows.withColumn("text", F.lit(" "))
    for job, docs in ((mixing.mixed_copies, rows), (quality.good_documents, rows), (near_duplicates.distinct_documents, rows.unionByName(blank))):
        kept = job(docs).collect()
        assert {(r.blocks, r.failed_rule, r.tags["k"]) for r in kept} == {(7, "mine", 1)} and len(set(r.text for r in kept)) == docs.count()


def test_rules_run_by_rejections_per_cost(spark, monkeypatch):
    rows = [(" ".join(["#"] * 60),)] * 3 + [(" ".join(f"w{i}" for i in range(80)),)]
    docs = spark.createDataFrame(rows, "text string")
    monkeypatch.setattr(quality, "measure_seconds", lambda sample: dict.fromkeys(quality.MEASURES, 1.0) | {"n_repeat_words": 9.0, "n_symbols": 0.1})
    names = [r.name for r in quality.rule_order(docs, quality.RULES)]
    assert names[0] == "many_symbols" and names.index("word_length") < names.index("repeated_words")


def test_licence_paragraphs_are_found(spark, docs):
    lines = {900: ("apache-2.0", "Licensed under the Apache License, Version 2.0."), 901: ("mit", "This is released under the MIT license"), 902: (None, "My driving license was renewed in May.")}
    more = spark.createDataFrame([(i, f"some words\n\n{t}\nmore words", None, None, None) for i, (_, t) in lines.items()], SCHEMA)
    found = {(r.doc_id, r.paragraph_no, r.family) for r in licences.find_licences(docs.unionByName(more)).collect()}
    assert found == {(i, 3, family) for i, (family, _) in lines.items() if family}


def test_wrapped_and_differently_worded_licences_are_found(spark, docs):
    header = """# This {0} is free software: you can redistribute it and/or
# modify it under the terms of the GNU {1}General
# Public License as published by the Free Software Foundation."""
    stated = [
        ("gpl", header.format("program", "")), ("lgpl", header.format("library", "Lesser ")), ("apache-2.0", "Released under the Apache License 2.0."),
        ("gpl", "Licensed under the GPL v3."), ("mit", "SPDX-License-Identifier: MIT"), ("isc", "Shared by its authors under the ISC licence."), ("cc0", "Licensed under CC0 1.0."),
        ("public-domain", "The authors have released this text into the public domain."), ("all-rights-reserved", "(c) A. Writer. All rights\nreserved."),
        ("cc-by-nc", "Available under CC BY-NC-SA 4.0"), ("cc-by", "Photo licensed under Creative Commons Attribution 4.0"), ("bsd", "This tool is BSD-3-Clause licensed."),
    ]
    stated += [("unknown", t) for t in ("Licensed under the EUPL.", "This database is made available under the Open Database License.", "Released under the Microsoft Public License (MS-PL).", "Licensed under the Zorblatt Community Licence 1.3.")]
    plain = [
        "Wir fahren mit dem Zug.", "Critics wrote at length about the history of the Apache License.", "The general public was in the library.",
        "This essay explains why all rights reserved is an outdated phrase.", "Students compared the MIT and BSD licenses in class.", "You need a licence to fish here.",
    ]
    rows = [(i, f"some words\n\n\nmore words here\n{t}\nand others") for i, t in enumerate([*[t for _, t in stated], *plain])]
    found = licences.find_licences(docs.select("doc_id", "text").where("doc_id >= 100").unionByName(spark.createDataFrame(rows, "doc_id long, text string")))
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in found.collect()) == [(i, 4, family) for i, (family, _) in enumerate(stated)]


def test_the_classifier_decides_and_the_templates_confirm(spark, docs, monkeypatch):
    rows = spark.createDataFrame([(1, "Released under the MIT License."), (2, "Two ways: under the MIT License, and for all those who can not use it, under the GPL v3.")], "doc_id long, text string")
    families = lambda: sorted((r.doc_id, r.family) for r in licences.find_licences(rows).collect())
    assert families() == [(1, "mit"), (2, "gpl"), (2, "mit")]
    monkeypatch.setattr(licences, "LIKENESS", 1.1)
    assert families() == [(1, "unknown"), (2, "unknown")]


def test_shards_are_even_stable_and_move_little(docs):
    names = sharding.shard_names(20)
    owners = sharding.slot_table(names)
    assert np.ptp(np.bincount(owners)) <= 1
    assert (np.array(names)[owners] == np.array(names)[sharding.slot_table(names[:-1])]).mean() > 0.85
    placed = sharding.assign_shards(docs, names)
    assert placed.count() == docs.count() and sorted(placed.columns) == sorted(docs.columns)


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    vocabulary = {c: i for i, c in enumerate(sorted({c for t in texts.values() for c in t or ""} | {"\x01", "?"}))}
    tokenizer = Tokenizer(models.BPE(vocabulary, [], unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    for by_word in (False, True):
        files = token_files.write_token_files(docs, str(tmp_path / "tokenizer.json"), str(tmp_path / f"ids-{by_word}"), 2, by_word)
        rows = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
        start = 0
        for i, text in texts.items():
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
            assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
            start += len(ids)


def test_planes_restore_ids():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids), 1000) == ids).all()


def test_model_probabilities_sum_to_one_and_use_the_context():
    model = language_model.LogBilinear(np.array([100.0, 100.0, 100.0]))
    turns = np.arange(60_000) % 3  # class i is followed by class i + 1
    for at in range(2, len(turns), 500):
        rows = np.arange(at, min(at + 500, len(turns)))
        model.learn(turns[rows - 1], turns[rows - 2], turns[rows])
    first, second, sums = model.tables()
    chances = np.exp(first[:, None, :] + second[None, :, :] - sums[:, :, None])
    assert np.allclose(chances.sum(axis=2), 1, atol=1e-4)
    assert chances[1, 0, 2] > 0.9


def test_held_out_scores_beat_counts_alone(spark, docs):
    draw = random.Random(3)
    sentence = lambda: " ".join(draw.choice(["the cat sat on", "a dog ran to", "we saw"]) + f" word{draw.randint(0, 400)}" for _ in range(30))
    rows = [(i, sentence(), i % 5 == 0) for i in range(200)] + [(900, None, True), (901, "", False)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert len(scored) == len(rows) and {r.n_tokens for r in scored if r.doc_id >= 900} == {1}
    held = [r for r in scored if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


JOBS = [
    repeated_bytes.earlier_byte_spans, repeated_words.repeated_passage_spans, near_duplicates.near_duplicates, near_duplicates.distinct_documents,
    mixing.mix, mixing.mixed_copies, quality.judge, licences.find_licences, lambda d: sharding.assign_shards(d, ["a", "b"]),
    lambda d: language_model.score_texts(d.selectExpr("doc_id", "text", "false AS held_out")),
]


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_and_repeated_and_null_rows(spark, docs, job):
    assert job(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "a b", None, None, None), (3, "a b c", "s", None, None), (3, "a b c", "s", None, None)], SCHEMA)
    job(odd).collect()


def test_digest_of_kept_text(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row in repeated_words.document_words_kept(spark, str(tmp_path)).where("n_removed = 0 AND n_words = 1").collect():
        assert len(row.kept_sha256) == len(hashlib.sha256().hexdigest())


def test_finished_steps_leave_no_shuffle_files_and_the_setting_as_it_was(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    before = spark.conf.get(storage.DROP_SHUFFLE_FILES)
    held = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {name for name in str(held.getAllFiles().mkString("\n")).split("\n") if "/shuffle_" in name}
    old = shuffles()
    assert len(storage.stored(counts, "counts").collect()) == 10
    deadline = time.monotonic() + 20
    while shuffles() - old and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffles() - old
    assert spark.conf.get(storage.DROP_SHUFFLE_FILES) == before
