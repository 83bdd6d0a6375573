"""Quality rules as a short-circuit cascade, cheapest rejection first.

Each rule reads one or two measures of a text. On a sample, the measures are
timed and the documents counted that each rule rejects; then the rules run in
order of rejections per cost, and a document that one rule rejects is spared all
later ones.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.words import WHITE_SPACE, let, window_hashes, word_list
from tidewater.sources.tables import read_table

REPEAT_WINDOW = 3


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text, the first one included.

    Windows are compared by 64-bit hash; only texts in which one repeats have
    them sorted to find where.
    """

    def positions(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(row: Column) -> Column:
            same = lambda w, k: F.coalesce(F.get(row, k)["h"] == w["h"], F.lit(False))
            return F.transform(F.filter(row, lambda w, k: same(w, k - 1) | same(w, k + 1)), lambda w: w["i"])

        return F.array_sort(let(ordered, twins))

    def covered(starts: Column) -> Column:
        # Each start covers a whole window, or as far as the next start; least() passes over the missing last one.
        reach = F.transform(starts, lambda p, k: F.least(F.get(starts, k + 1) - p, F.lit(REPEAT_WINDOW)))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(positions(hashes), covered))

    return let(window_hashes(words, REPEAT_WINDOW), count).cast("long")


def _lines_with_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")


def _without(text: Column, characters: str) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.regexp_replace(text, characters, ""))).cast("long")


# What each measure of a text is, given the text and its list of words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text, words: _without(text, r"[#*$%&|<>]+"),
    "n_capitals": lambda text, words: _without(text, r"\p{Lu}+"),
    "n_lines": lambda text, words: F.size(_lines_with_words(text)).cast("long"),
    "n_dup_lines": lambda text, words: let(_lines_with_words(text), lambda n: F.size(n) - F.size(F.array_distinct(n))).cast("long"),
    "n_repeat_words": lambda text, words: repeated_words(words),
}

# Documents on which costs and rejections are estimated, and how often each measure is timed.
SAMPLE_ROWS = 5_000
TIMINGS = 2


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``fails`` holds for the measures named in ``reads``."""

    name: str
    reads: tuple[str, ...]
    fails: Callable[..., Column]


BASE_RULES = (
    Rule("few_words", ("n_words",), lambda words: words < 50),
    Rule("repeated_words", ("n_words", "n_repeat_words"), lambda words, repeated: 100 * repeated > 50 * words),
)

RULES = BASE_RULES + (
    Rule("many_symbols", ("n_words", "n_symbols"), lambda words, symbols: 100 * symbols > 20 * words),
    Rule("shouting", ("word_chars", "n_capitals"), lambda chars, capitals: 100 * capitals > 40 * chars),
    Rule("repeated_lines", ("n_lines", "n_dup_lines"), lambda lines, repeated: 100 * repeated > 50 * lines),
    Rule("word_length", ("n_words", "word_chars"), lambda words, chars: (chars < 2 * words) | (chars > 20 * words)),
)


def measure_seconds(sample: DataFrame) -> dict[str, float]:
    """How long each measure takes on a sample ``(text, _words)`` of documents, above just reading it."""

    def seconds(column: Column) -> float:
        times = []
        for _ in range(TIMINGS):
            start = time.perf_counter()
            sample.agg(F.sum(column)).collect()
            times.append(time.perf_counter() - start)
        return min(times)

    reading = seconds(F.octet_length("text") + F.size("_words"))
    return {m: max(seconds(measure(F.col("text"), F.col("_words"))) - reading, 0.0) for m, measure in MEASURES.items()}


def rule_order(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejected share of a sample per second of work, highest first.

    About ``sample_rows`` documents are drawn and split into words once; on them,
    every measure is timed and every rule applied. The order decides how much
    work is spared, never which documents are kept. A sample without rows leaves
    the rules in the given order.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    drawn = docs.select("text").sample(share, seed=17)
    sample = stored(drawn.select(F.coalesce("text", F.lit("")).alias("text"), word_list(F.col("text")).alias("_words")), "quality-sample")
    measures = {m: measure(F.col("text"), F.col("_words")) for m, measure in MEASURES.items()}
    rejected = sample.agg(*[F.avg(r.fails(*[measures[m] for m in r.reads]).cast("int")) for r in rules]).first()
    seconds = measure_seconds(sample)
    # Even a rule that costs nothing to measure takes a moment.
    gain = [(rejected[i] or 0.0) / (1e-3 + sum(seconds[m] for m in r.reads)) for i, r in enumerate(rules)]
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain[i])]


def first_failure(rules: Sequence[Rule], measures: Mapping[str, Column]) -> Column:
    """Name of the first rule that rejects, NULL if none does; later rules are not evaluated."""
    cascade = F
    for rule in rules:
        cascade = cascade.when(rule.fails(*[measures[m] for m in rule.reads]), F.lit(rule.name))
    return cascade


def with_measures(docs: DataFrame, names: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """Add the named measures of ``text``; input columns of these names are replaced."""
    kept = [c for c in docs.columns if c not in names]
    split = docs.select(*kept, word_list(F.col("text")).alias("_words"))
    return split.select(*kept, *[MEASURES[m](F.col("text"), F.col("_words")).alias(m) for m in names])


def _verdict(docs: DataFrame, rules: Sequence[Rule], sample_rows: int) -> Column:
    """The rule that rejects ``text``, NULL for kept documents."""
    order, text = rule_order(docs, rules, sample_rows), F.col("text")
    # Bound within one expression, so that a filter on the verdict doesn't split the text once for each rule.
    return let(word_list(text), lambda words: first_failure(order, {m: f(text, words) for m, f in MEASURES.items()}))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``failed_rule`` to documents ``(text, ...)``: a rule that rejects it, NULL for kept ones.

    NULL, empty and blank texts have no words and are rejected. If several rules
    reject a document, the one that is named depends on their order.
    """
    kept = [c for c in docs.columns if c != "failed_rule"]
    return docs.select(*kept, _verdict(docs, rules, sample_rows).alias("failed_rule"))


def good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    return docs.where(_verdict(docs, rules, sample_rows).isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document: short and repetitive ones fail the base rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = with_measures(docs)
    measures = {m: F.col(m) for m in MEASURES}
    order = rule_order(docs, RULES)
    base_failed = first_failure(BASE_RULES, measures).isNotNull()
    kept = F.when(base_failed, F.lit(False)).otherwise(first_failure(order, measures).isNull())
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), kept.alias("kept"),
    )
