"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a token from the two before it. Frequent words are classes of
their own, other listed words share classes by frequency, and rare and unseen
words share one; a word's probability is its class's, given the context, times
its part of that class, so that all probabilities sum to 1. Counts come from
all training documents. Training runs inside Spark tasks, each over its part of
the documents from a common start, and the parameters are averaged.

With two context words the score of a class is a sum of two terms, one for each.
Matrix products give both terms and the normaliser for all contexts at once, so
scoring a token takes four lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import Texts, hashed_words, text_slices
from tidewater.llm.storage import stored
from tidewater.sources.tables import read_table

# The end of a text as a token; words have other hashes.
END = np.uint64(0x5EED0FE17D)
# Words are listed that occur so often and are at least this share of all tokens. So the list, which goes to every task, can't pass a million.
LEAST_COUNT = 5
LEAST_SHARE = 1e-6
OWN_CLASSES = 2048
SHARED_CLASSES = 48
WIDTH = 16
NOISE = 64
BATCH = 4096
RATE = 0.05


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, each text's with an end, and the bounds of each text's."""
    words = hashed_words(texts, fold_case=True)
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def token_counts(docs: DataFrame) -> DataFrame:
    """Rows ``(token, n)`` for every token of all texts; each task counts before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens_of(texts)[0] for texts in text_slices(batch.column("text"))]
            if parts:
                token, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_pydict({"token": token.view(np.int64), "n": n})

    return docs.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Listed words in order of hash with class and count; class 0 is the end, the last class all other words."""

    tokens: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    class_counts: np.ndarray
    unseen: float

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the list and class of each token; the place of one that isn't listed is -1."""
        if not len(self.tokens):
            return np.full(len(tokens), -1), np.full(len(tokens), len(self.class_counts) - 1)
        place = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        place = np.where(self.tokens[place] == tokens, place, -1)
        return place, np.where(place < 0, len(self.class_counts) - 1, self.classes[place])


def make_vocabulary(counts: DataFrame, total: int) -> Vocabulary:
    """List the frequent tokens; how often a rare word is one never seen follows from the words seen once."""
    end = int(END.view(np.int64))
    top = counts.where((F.col("n") >= max(LEAST_COUNT, LEAST_SHARE * total)) | (F.col("token") == end))
    top = top.orderBy(F.col("token") != end, F.col("n").desc(), "token").toPandas()
    tokens, n = top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    # After the end and the classes of one word, each further class covers the same ratio of ranks.
    rank = np.arange(len(n))
    shared = np.log(np.maximum(rank, OWN_CLASSES) / OWN_CLASSES) / np.log(max(len(n) / OWN_CLASSES, 2.0)) * SHARED_CLASSES
    classes = np.where(rank < OWN_CLASSES, rank, OWN_CLASSES + np.minimum(shared.astype(int), SHARED_CLASSES - 1))
    class_counts = np.bincount(classes, weights=n, minlength=OWN_CLASSES + SHARED_CLASSES + 1)
    class_counts[-1] = total - n.sum()
    once = counts.where("n = 1").count()
    order = np.argsort(tokens)
    unseen = float(np.clip(once / max(class_counts[-1], 1.0), 0.01, 0.9))
    return Vocabulary(tokens[order], classes[order], n[order], class_counts, unseen)


class LogBilinear:
    """Scores of classes after two context classes: ``(R[a] @ A + R[b] @ B) @ Q[class] + bias[class]``."""

    def __init__(self, class_counts: np.ndarray):
        draw, size = np.random.default_rng(17), len(class_counts)
        share = (class_counts + 0.5) / (class_counts + 0.5).sum()
        small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        self.noise = share
        self.values = [small(size, WIDTH), np.eye(WIDTH, dtype=np.float32), np.eye(WIDTH, dtype=np.float32), small(size, WIDTH), np.log(share).astype(np.float32)]
        self.squares = [np.full_like(v, 1.0) for v in self.values]
        self.draw = draw

    def learn(self, first: np.ndarray, second: np.ndarray, target: np.ndarray) -> None:
        """One step on a batch: tell the targets from words drawn by frequency."""
        R, A, B, Q, bias = self.values
        drawn = self.draw.choice(len(bias), NOISE, p=self.noise)
        log_noise = np.log(NOISE * self.noise).astype(np.float32)
        x, y = R[first], R[second]
        context = x @ A + y @ B
        real = np.einsum("ij,ij->i", context, Q[target]) + bias[target] - log_noise[target]
        fake = context @ Q[drawn].T + (bias[drawn] - log_noise[drawn])
        real, fake = 1 / (1 + np.exp(-real)) - 1, 1 / (1 + np.exp(-fake))
        back = real[:, None] * Q[target] + fake @ Q[drawn]
        steps = [np.zeros_like(v) for v in self.values]
        np.add.at(steps[0], first, back @ A.T)
        np.add.at(steps[0], second, back @ B.T)
        steps[1], steps[2] = x.T @ back, y.T @ back
        np.add.at(steps[3], target, real[:, None] * context)
        np.add.at(steps[3], drawn, fake.T @ context)
        steps[4] = (np.bincount(target, real, len(bias)) + np.bincount(drawn, fake.sum(axis=0), len(bias))).astype(np.float32)
        for value, square, step in zip(self.values, self.squares, steps):
            square += step * step
            value -= RATE * step / np.sqrt(square)

    def packed(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.values])

    def unpack(self, packed: np.ndarray) -> None:
        cuts = np.cumsum([v.size for v in self.values])[:-1]
        self.values = [p.reshape(v.shape).astype(np.float32) for p, v in zip(np.split(packed, cuts), self.values)]

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score terms by (first context, class) and (second context, class), the latter with the normaliser's share taken out.

        Returns both and the logarithms of the sums over all classes, by context pair.
        """
        R, A, B, Q, bias = self.values
        first, second = R @ A @ Q.T, R @ B @ Q.T + bias
        # The sum of exp(x + y) over classes is a product of matrices; taking out each row's maximum keeps it in range.
        most = [t.max(axis=1, keepdims=True).astype(np.float64) for t in (first, second)]
        sums = np.log(np.exp(first - most[0]) @ np.exp(second - most[1]).T + 1e-300) + most[0] + most[1].T
        return first, second, sums.astype(np.float32)


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the tokens one and two before each; before a text stands the end."""
    before = np.concatenate([[0], classes[:-1]])
    further = np.concatenate([[0, 0], classes[:-2]])[: len(classes)]
    further[bounds[:-1]] = 0  # the token before a text's first is the last text's end, class 0, already
    second = bounds[:-1] + 1
    further[second[second < bounds[1:]]] = 0
    return before, further


def train(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Fit the model to all texts of ``docs``; tasks learn apart and their parameters are averaged by tokens seen."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = shared.value, 0
        model = LogBilinear(words.class_counts)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                tokens, bounds = tokens_of(texts)
                classes = words.find(tokens)[1]
                before, further = _contexts(classes, bounds)
                order = model.draw.permutation(len(classes))
                for at in range(0, len(order), BATCH):
                    rows = order[at : at + BATCH]
                    model.learn(before[rows], further[rows], classes[rows])
                seen += len(classes)
        if seen:
            yield pa.RecordBatch.from_pydict({"seen": [float(seen)], "model": [(model.packed() * np.float64(seen)).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = 0.0, None
        for batch in batches:
            for n, packed in zip(batch.column("seen").to_pylist(), batch.column("model").to_pylist()):
                values = np.frombuffer(packed, dtype=np.float64)
                seen, total = seen + n, values if total is None else total + values
        if seen:
            yield pa.RecordBatch.from_pydict({"seen": [seen], "model": [total.tobytes()]})

    kind = "seen double, model binary"
    # The driver gets 16 sums, however many tasks there were.
    parts = docs.select("text").mapInArrow(learn, kind).repartition(16).mapInArrow(add, kind).collect()
    model = LogBilinear(vocabulary.class_counts)
    if parts:
        model.unpack(sum(np.frombuffer(p["model"], dtype=np.float64) for p in parts) / sum(p["seen"] for p in parts))
    return model


SCORED = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_listed bigint, base double, score double, rare array<struct<token:bigint,n:int>>"


def _score(shared, base_total: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (first, second, sums) = shared.value
        part = np.log(np.maximum(words.counts, 1) / np.maximum(words.class_counts[words.classes], 1))
        base = np.log10((words.counts + 1) / base_total)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                tokens, bounds = tokens_of(texts)
                place, classes = words.find(tokens)
                before, further = _contexts(classes, bounds)
                chance = first[before, classes] + second[further, classes] - sums[before, further]
                listed = place >= 0
                chance = chance + np.where(listed, part[place] if len(part) else 0.0, 0.0)
                plain = np.where(listed, base[place] if len(base) else 0.0, 0.0)
                add = lambda x: np.add.reduceat(x, bounds[:-1])
                rare = np.flatnonzero(~listed)
                cuts = np.searchsorted(rare, bounds).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(tokens[rare].view(np.int64)), pa.array(np.ones(len(rare), np.int32))], ["token", "n"])
                rows = slice(texts.first, texts.first + len(texts))
                own = lambda c: batch.column(c)[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        own("row"), own("doc_id"), own("held_out"), pa.array(np.diff(bounds)), pa.array(add(listed.astype(np.int64))),
                        pa.array(add(plain)), pa.array(add(chance.astype(np.float64)) / np.log(10)), pa.ListArray.from_arrays(pa.array(cuts), pairs),
                    ],
                    ["row", "doc_id", "held_out", "n_tokens", "n_listed", "base", "score", "rare"],
                )

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on the documents of ``(doc_id, text, held_out)`` that aren't held out and score all of them.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`` for every row. Tokens are words, A-Z in lower case, and an end after
    each text, which is all that a NULL or blank text has. ``base_score`` is the
    log10 probability by counts alone, plus one each; ``score`` the model's. A
    token that no training text holds counts as one unseen word in both.
    """
    training = docs.where("NOT held_out")
    counts = stored(token_counts(training), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = make_vocabulary(counts, total)
    model = train(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model.tables()))
    base_total = float(total + distinct + 1)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    scored = stored(rows.mapInArrow(_score(shared, base_total), SCORED), "scored")

    # Rare words are looked up in the full counts. None of them is frequent, so no task gets many more than others.
    rare = scored.select("row", F.explode("rare").alias("_rare")).select("row", "_rare.token", "_rare.n")
    known = counts.where(F.col("n") > 0).withColumnsRenamed({"token": "_token", "n": "_count"})
    found = rare.join(known, F.col("token") == F.col("_token"), "left")
    count = F.coalesce("_count", F.lit(0))
    seen_part = (1 - vocabulary.unseen) / max(float(vocabulary.class_counts[-1]), 1.0)
    part = F.when(count > 0, F.log10(count * F.lit(seen_part))).otherwise(F.lit(float(np.log10(vocabulary.unseen))))
    sums = found.groupBy("row").agg(
        F.sum((count > 0).cast("long")).alias("_known"), F.sum(F.log10((count + 1) / F.lit(base_total))).alias("_base"), F.sum(part).alias("_part")
    ).withColumnRenamed("row", "_row")
    none = F.lit(0)
    return scored.join(sums, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_listed") + F.coalesce("_known", none)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("_base", none)).alias("base_score"),
        (F.col("score") + F.coalesce("_part", none)).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents; those whose id has a CRC-32 of 2 modulo 7 are held out of training."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return score_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text", (fold == 2).alias("held_out")))
