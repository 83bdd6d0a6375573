"""Sliding-window jobs over the tokens of landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import SPACE, java_split
from tidewater.operators.aggregates import joined_slices, text_slices
from tidewater.operators.batches import sliding_counts, with_sliding_window, zero_filled
from tidewater.operators.tokens import explode_tokens
from tidewater.plans.landed import FIRST_LANDING_SQL, SPACE_FIELDS_SQL, TRIM_CHARS, landed_lines, line_blocks, step_rows


def line_tokens(lines: DataFrame) -> DataFrame:
    """``modified, path, line_no, position, token``: trimmed space-separated tokens of each line."""
    return explode_tokens(
        lines, "value", keep=["modified", "path", "line_no"], position="position", trim_tokens=True
    )


def window_tokens(lines: DataFrame, length: int = 15, slide: int = 5) -> DataFrame:
    """Every token occurrence in every window that holds it."""
    windowed = with_sliding_window(line_tokens(lines), "modified", length, slide)
    return windowed.select("window_start", "window_end", "path", "line_no", "position", "token")


def window_token_counts(spark: SparkSession, lines: DataFrame, length: int = 15, slide: int = 5) -> DataFrame:
    """``window_end, count``: tokens per window, for every end between the first and last non-empty window."""
    per_line = lines.select("modified", F.size(java_split("value", SPACE)).alias("_n")).where(F.col("_n") > 0)
    counts = sliding_counts(per_line, "modified", [], length, slide, weight=F.col("_n"))
    return zero_filled(spark, counts.select("window_end", "count"), "window_end", slide, ["count"]).select(
        "window_end", F.col("count").cast("bigint").alias("count")
    )


def rows_per_end(counts: DataFrame) -> DataFrame:
    """``window_end, rows``: how many rows a windowed result holds for each end."""
    return counts.groupBy("window_end").agg(F.count(F.lit(1)).alias("rows"))


def window_value_counts(lines: DataFrame, length: int = 15, slide: int = 5) -> DataFrame:
    """``window_start, window_end, token, one, count`` for each token present in a window."""
    counts = sliding_counts(line_tokens(lines), "modified", ["token"], length, slide)
    return counts.select("window_start", "window_end", "token", F.lit(1).alias("one"), "count")


def window_folds(lines: DataFrame, length: int = 15, slide: int = 5, separator: str = "**") -> DataFrame:
    """``window_start, window_end, tokens, total``: a window's tokens joined in landing order, and their count."""
    slices = text_slices(line_tokens(lines), ["modified"], line_blocks(), ["line_no", "position"], "token", separator)
    folded = joined_slices(with_sliding_window(slices, "modified", length, slide), ["window_start", "window_end"], separator, "tokens", "total")
    return folded.select("window_start", "window_end", "tokens", "total")


def window_key_sums(lines: DataFrame, length: int = 21, slide: int = 10) -> DataFrame:
    """``window_start, window_end, token, total``: weight-1 pairs summed per token and window."""
    counts = sliding_counts(line_tokens(lines), "modified", ["token"], length, slide, alias="total")
    return counts.select("window_start", "window_end", "token", "total")


# Rows that one task fills in, so that the number of tasks follows the size of the result.
FILLED_ROWS = 5_000_000


def window_key_sums_with_zeros(spark: SparkSession, lines: DataFrame, length: int = 20, slide: int = 10, span: int = 1000) -> DataFrame:
    """``window_end, token, total``, where a token keeps a row (0 when absent) in every window
    from its first one to the last window holding any token.

    Each sum is followed by zeros up to the token's next one, so only the sums are
    shuffled and not the zeros. The windows are generated in two steps, first every
    ``span`` windows and then those in between, so no long list of them is held.
    """
    sums = sliding_counts(line_tokens(lines), "modified", ["token"], length, slide, alias="total")
    sums = sums.select(F.unix_seconds("window_end").alias("_end"), "token", "total")
    firsts = sums.groupBy("token").agg(F.min("_end").alias("_first"), F.max("_end").alias("_last"))
    tokens, first, last = firsts.agg(F.count(F.lit(1)), F.sum("_first"), F.max("_last")).first()
    if not tokens:
        return spark.createDataFrame([], "window_end TIMESTAMP, token STRING, total BIGINT")
    tasks = ((tokens * last - first) // slide + tokens) // FILLED_ROWS + 1
    following = F.lead("_end", 1, last + slide).over(Window.partitionBy("token").orderBy("_end"))
    until = sums.withColumn("_until", following - slide)
    every = lambda start, end, seconds: F.explode(F.sequence(start, end, F.lit(seconds).cast("bigint")))
    spans = until.select("token", "total", "_end", "_until", every("_end", "_until", slide * span).alias("_from"))
    spans = spans.repartition(tasks, "token", "_from")
    filled = spans.select("token", "total", "_end", every("_from", F.least("_until", F.col("_from") + slide * (span - 1)), slide).alias("_at"))
    total = F.when(F.col("_at") == F.col("_end"), F.col("total")).otherwise(0).cast("bigint")
    return filled.select(F.timestamp_seconds("_at").alias("window_end"), "token", total.alias("total"))


def window_key_sums_until_gone(lines: DataFrame, length: int = 20, slide: int = 10) -> DataFrame:
    """``window_end, token, total``: a token's sums, and one row of 0 for the window in which it is gone."""
    sums = window_key_sums(lines, length, slide).select("window_end", "token", "total")
    following = sums.select((F.col("window_end") + F.make_interval(secs=F.lit(slide))).alias("window_end"), "token")
    gone = following.join(sums, ["window_end", "token"], "left_anti")
    return sums.unionByName(gone.withColumn("total", F.lit(0).cast("bigint")))


# Jobs over the tables folder.


def sliding_window_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of the last 15 seconds, every 5 seconds."""
    return window_tokens(landed_lines(spark, tables_dir), 15, 5)


def window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per 15-second window every 5 seconds, 0 for empty windows."""
    return window_token_counts(spark, landed_lines(spark, tables_dir), 15, 5)


def window_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the windowed token count emits per slide."""
    return rows_per_end(window_token_counts(spark, landed_lines(spark, tables_dir), 15, 5))


def window_count_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (token, 1) pair counted per 15-second window every 5 seconds."""
    return window_value_counts(landed_lines(spark, tables_dir), 15, 5)


def window_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 15-second window folded into its joined tokens and their count."""
    return window_folds(landed_lines(spark, tables_dir), 15, 5)


def window_reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-token sums over 21-second windows every 10 seconds."""
    return window_key_sums(landed_lines(spark, tables_dir), 21, 10)


def window_reduce_by_key_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-token sums over 20-second windows every 10 seconds, keeping zero rows for seen tokens."""
    return window_key_sums_with_zeros(spark, landed_lines(spark, tables_dir), 20, 10)


def window_operators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All outputs of the sliding-window job for each window, as ``step, result``."""
    lines = landed_lines(spark, tables_dir)
    counts = window_token_counts(spark, lines, 15, 5)
    return step_rows(
        {
            "window_lines": window_tokens(lines, 15, 5),
            "count": counts,
            "count_rows": rows_per_end(counts),
            "count_by_value": window_value_counts(lines, 15, 5),
            "fold": window_folds(lines, 15, 5),
            "reduce_by_key": window_key_sums(lines, 21, 10),
            "reduce_by_key_until_gone": window_key_sums_until_gone(lines, 20, 10),
        }
    )


# Reference SQL (DuckDB dialect): one row per window and token occurrence,
# for epoch-aligned windows of {length} seconds every {slide} seconds.
WINDOW_TOKENS_TEMPLATE_SQL = f"""WITH {FIRST_LANDING_SQL},
split AS (SELECT *, {SPACE_FIELDS_SQL} AS f FROM lines),
raw AS (SELECT path, line_no, modified, unnest(f) AS tok, generate_subscripts(f, 1) AS position FROM split),
toks AS (
  SELECT path, line_no, modified, epoch_us(modified) AS us, position, trim(tok, {TRIM_CHARS}) AS token FROM raw
),
wt AS (
  SELECT toks.*, (us // ({{slide}} * 1000000) - r.i) * {{slide}} * 1000000 AS ws
  FROM toks, range(CAST(ceil({{length}} / {{slide}}) AS BIGINT)) r(i)
  WHERE us < (us // ({{slide}} * 1000000) - r.i) * {{slide}} * 1000000 + {{length}} * 1000000
)"""

SLIDING_WINDOW_LINES_SQL = WINDOW_TOKENS_TEMPLATE_SQL.format(length=15, slide=5) + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end, path, line_no,
       CAST(position AS INTEGER) AS position, token FROM wt"""

WINDOW_VALUE_COUNTS_SQL = WINDOW_TOKENS_TEMPLATE_SQL.format(length=15, slide=5) + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end, token, 1 AS one,
       count(*) AS count FROM wt GROUP BY ws, token"""

WINDOW_KEY_SUMS_SQL = WINDOW_TOKENS_TEMPLATE_SQL.format(length=21, slide=10) + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 21000000) AS window_end, token,
       count(*) AS total FROM wt GROUP BY ws, token"""

WINDOW_FOLDS_SQL = WINDOW_TOKENS_TEMPLATE_SQL.format(length=15, slide=5) + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end,
       string_agg(token, '**' ORDER BY modified, path, line_no, position) AS tokens, count(*) AS total
FROM wt GROUP BY ws"""
