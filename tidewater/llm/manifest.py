"""A Merkle manifest of a dataset: one root digest, and for every row a short proof that it belongs to it.

Rows are the leaves of a binary hash tree for each part of the dataset (such as
a language), in the order of a key; the parts' roots are the leaves of a last
tree above them. Two neighbours become the digest of their joined hex digests,
and a node without a neighbour the digest of itself, until one node is left.

A leaf's place in the tree is its rank, and the binary digits of the rank are
columns. Within a block of ``1 << BLOCK_BITS`` leaves, one digit after the other
is grouped away, the children nested in their parent's row. A whole block is
then a row of bounded size, from which proofs are unfolded without a join. Block
digests are the leaves of the next tree, and so on; what lies above a block is
the same for all of its leaves and is joined to the block, not to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

BLOCK_BITS = 10
STEP_TYPE = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Hex SHA-256 of the columns' values as text, each with its length in UTF-8 bytes, or ``-`` if it is NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def proof_digest(path: Column) -> Column:
    """Hex SHA-256 of the neighbours on a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the neighbours on its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _ranked(leaves: DataFrame) -> DataFrame:
    """``part, rank, total, digest, item``: each leaf's place in its part, from 0, and the part's number of leaves."""
    order = ["part", F.col("key").asc_nulls_first(), "digest", "_tie"]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = leaves.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(parts, *order)
    laid = laid.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    # The number holds the range in its upper bits and the place in it in the lower 33.
    laid = stored(
        laid.select("part", "digest", "item", F.shiftright("_at", 33).alias("_range"), F.col("_at").bitwiseAND((1 << 33) - 1).alias("_row")),
        "manifest-leaves",
    )
    part = Window.partitionBy("part")
    before = F.sum("_n").over(part.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    spans = laid.groupBy("part", "_range").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    spans = spans.select("part", "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(part).alias("total"))
    return laid.join(spans, ["part", "_range"]).select("part", (F.col("_row") + F.col("_shift")).alias("rank"), "total", "digest", "item")


def _rolled(nodes: DataFrame) -> DataFrame:
    """``part, block, total, digest, kids``: every block of nodes rolled up into one row."""
    digits = [f"_d{level}" for level in range(BLOCK_BITS)]
    rows = nodes.select(
        "part", F.shiftright("rank", BLOCK_BITS).alias("block"), "total", "digest", F.col("item").alias("kids"),
        *[F.shiftright("rank", level).bitwiseAND(1).cast("byte").alias(d) for level, d in enumerate(digits)],
    ).repartition("part", "block")
    for level, digit in enumerate(digits):
        rows = rows.groupBy("part", "block", "total", *digits[level + 1 :]).agg(F.collect_list(F.struct(digit, "digest", "kids")).alias("kids"))
        # There are two at most, in the order in which they came.
        rows = rows.withColumn("kids", F.when(F.get(f"kids.{digit}", F.lit(0)) == 1, F.reverse("kids")).otherwise(F.col("kids")))
        joined = F.sha2(F.array_join(F.col("kids.digest"), ""), 256)
        alone = F.col("total") <= (1 << level)
        rows = rows.withColumn("digest", F.when(alone, F.get("kids.digest", F.lit(0))).otherwise(joined))
    return rows.select("part", "block", "total", "digest", "kids")


def _unrolled(blocks: DataFrame) -> DataFrame:
    """The nodes of each block, ``digest, item, path`` beside its other columns; ``above`` is the path over the block."""
    others = [c for c in blocks.columns if c not in ("block", "total", "digest", "kids", "above")]
    rows = blocks.withColumnRenamed("above", "path")
    for level in reversed(range(BLOCK_BITS)):
        # With both neighbours before and after it, each child carries its own step of the path.
        near = lambda kids, at: F.coalesce(F.get(kids, at)["digest"], F.lit(""))
        first, second = near(F.col("kids"), F.lit(0)), near(F.col("kids"), F.lit(1))
        kids = F.transform(
            "kids",
            lambda kid, i: F.struct(
                kid["digest"].alias("digest"), kid["kids"].alias("kids"),
                F.when(i == 0, F.lit("")).otherwise(first).alias("before"), F.when(i == 0, second).otherwise(F.lit("")).alias("after"),
            ),
        )
        rows = rows.select(*others, "total", "path", F.explode(kids).alias("_kid"))
        step = F.array(F.struct("_kid.before", "_kid.after"))
        path = F.when(F.col("total") > (1 << level), F.concat(step, "path")).otherwise(F.col("path"))
        rows = rows.select(*others, "total", path.alias("path"), "_kid.digest", "_kid.kids")
    return rows.select(*others, "digest", F.col("kids").alias("item"), "path")


def _topped(blocks: DataFrame) -> DataFrame:
    """Blocks with ``above``, the path from the block to its part's root, and ``top``, that root."""
    most = blocks.agg(F.max("total")).first()[0] or 0
    if most <= 1 << BLOCK_BITS:
        return blocks.withColumn("above", F.array().cast(STEP_TYPE)).withColumn("top", F.col("digest"))
    total = F.shiftright(F.col("total") + ((1 << BLOCK_BITS) - 1), BLOCK_BITS).alias("total")
    nodes = blocks.select("part", F.col("block").alias("rank"), total, "digest", F.col("block").alias("item"))
    upper = _unrolled(_topped(stored(_rolled(nodes), "manifest-blocks")))
    return blocks.join(upper.select("part", F.col("item").alias("block"), F.col("path").alias("above"), "top"), ["part", "block"])


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """``item, digest, path, subroot, root`` for every row of ``leaves (part, key, digest, item)``.

    ``part`` (text) names the tree of a leaf and ``key`` its order there; both may
    be NULL, which comes first. Leaves with equal keys are ordered by digest;
    repeated rows are leaves of their own. ``item`` is carried through.
    ``path`` lists the neighbours from leaf to root, on each
    level ``before`` and ``after`` the node, empty where there is none. An empty
    table gives no rows.
    """
    # A NULL part gets a name of its own that sorts before all others.
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit("")).alias("part"), "key", "digest", "item")
    blocks = _topped(stored(_rolled(_ranked(named)), "manifest-blocks"))
    tops = blocks.where("block = 0").select(F.lit("").alias("part"), F.col("part").alias("key"), F.col("top").alias("digest"), F.col("part").alias("item"))
    roots = _unrolled(_topped(stored(_rolled(_ranked(tops)), "manifest-blocks")))
    roots = roots.select(F.col("item").alias("part"), F.col("path").alias("_over"), F.col("top").alias("root"))
    whole = blocks.join(roots, "part").withColumn("above", F.concat("above", "_over")).withColumnRenamed("top", "subroot").drop("_over", "part")
    return _unrolled(whole).select("item", "digest", "path", "subroot", "root")
