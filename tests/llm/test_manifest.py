"""Merkle proofs against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest

SCHEMA = "part string, key long, digest string, total long, item struct<id: int, rank: string>"


def joined(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests, and for each the neighbours ``(before, after)`` on its way there."""
    paths, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(held):
            for leaf in leaves:
                paths[leaf].append(("" if i % 2 == 0 else nodes[i - 1], nodes[i + 1] if i % 2 == 0 and i + 1 < len(nodes) else ""))
        held = [sum(held[i : i + 2], []) for i in range(0, len(held), 2)]
        nodes = [joined(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    parts = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(row[0], []).append(row)
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([r[2] for r in parts[name]]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return sorted(
        (row[4][0], row[2], tuple(path + over), trees[name][0], root)
        for name, over in zip(names, above)
        for row, path in zip(parts[name], trees[name][1])
    )


def leaf(number, part, key):
    return (part, key, joined(str(number)), 5, (number, "carried"))


@pytest.mark.parametrize("bits", [2, 10])
def test_proofs_equal_a_tree_built_by_hand(spark, monkeypatch, bits):
    monkeypatch.setattr(manifest, "BLOCK_BITS", bits)
    rows = [leaf(i, ["en", None, "", "é", "zz"][min(i % 9, 4)], 1000 - 3 * i) for i in range(150)]
    rows += [leaf(200, "lone", 1), leaf(201, "en", None), leaf(202, "en", 7), leaf(203, "en", 7)]
    proofs = manifest.merkle_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = sorted((r.item.id, r.digest, tuple(map(tuple, r.path)), r.subroot, r.root) for r in proofs.collect())
    assert found == expected(rows)
    folded = proofs.select((manifest.folded_root(F.col("digest"), F.col("path")) == F.col("root")).alias("same"))
    assert {r.same for r in folded.collect()} == {True}
    spoilt = proofs.select((manifest.folded_root(F.sha2("digest", 256), F.col("path")) == F.col("root")).alias("same"))
    assert {r.same for r in spoilt.collect()} == {False}


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [leaf(1, "a", 1)] * 3
    proofs = manifest.merkle_proofs(spark.createDataFrame(rows, SCHEMA)).collect()
    first, second = joined(rows[0][2], rows[0][2]), joined(rows[0][2])
    assert len(proofs) == 3 and {p.root for p in proofs} == {joined(first, second)}


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.merkle_proofs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digest_of_a_row(spark):
    df = spark.createDataFrame([(1, None, "é:\n", "")], "a int, b string, c string, d string")
    assert df.select(manifest.row_digest(["a", "b", "c", F.col("d")])).first()[0] == joined("1:1", "-", "4:é:\n", "0:")
