"""Jobs over lines of text files landed in a watched folder, per 5-second batch of landing time."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import java_trim
from tidewater.operators.aggregates import count_by, joined_slices, reduce_by_key, text_slices
from tidewater.operators.batches import batch_end, zero_filled
from tidewater.operators.joins import entry_match_counts, matching_rows, self_cogroup, self_join
from tidewater.operators.records import pair_reason, split_accepted, with_pair, with_person
from tidewater.operators.tokens import explode_tokens
from tidewater.sources.lines import LINE_COLUMNS, first_landing
from tidewater.session import fresh_subdir
from tidewater.sources.tables import read_table

BATCH_SECONDS = 5

log = logging.getLogger(__name__)


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``dropped_lines`` table, each (path, line_no) once."""
    return first_landing(read_table(spark, tables_dir, "dropped_lines"))


def pairs(lines: DataFrame) -> DataFrame:
    """``path, line_no, key, val``: first field as key, second as a 32-bit integer or NULL."""
    return with_pair(lines).select("path", "line_no", "key", "val")


def batched_pairs(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    return with_pair(lines).withColumn("batch_end", batch_end("modified", seconds))


def trimmed_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, trimmed``: each line without outer characters up to U+0020."""
    return lines.select("path", "line_no", java_trim("value").alias("trimmed"))


def prefixed_lines(lines: DataFrame, prefix: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Raw lines that begin with ``prefix`` (exact code points, untrimmed), with their batch."""
    kept = lines.where(F.col("value").startswith(prefix))
    return kept.select(batch_end("modified", seconds).alias("batch_end"), "path", "line_no", "value")


def batch_sums(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``batch_end, key, total``: integer values summed per batch and key."""
    return reduce_by_key(batched_pairs(lines, seconds), ["batch_end"], "key", "val").select("batch_end", "key", "total")


def batch_self_join(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Each trimmed line paired with 1, joined with itself on equal text within its batch."""
    weighted = lines.select(
        batch_end("modified", seconds).alias("batch_end"), java_trim("value").alias("line"), F.lit(1).alias("one")
    )
    joined = self_join(weighted, ["batch_end", "line"], {"one": "left_one"}, {"one": "right_one"})
    return joined.select("batch_end", "line", "left_one", "right_one")


def batch_cogroup(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``batch_end, key, left_vals, right_vals``: a batch's pairs cogrouped with themselves."""
    keyed = batched_pairs(lines, seconds).where(F.col("key").isNotNull())
    return self_cogroup(keyed, ["batch_end"], "key", "val").select("batch_end", "key", "left_vals", "right_vals")


def batch_counts(spark: SparkSession, lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``batch_end, count`` for every batch from the first to the last, 0 when empty."""
    counted = count_by(lines.select(batch_end("modified", seconds).alias("batch_end")), ["batch_end"])
    return zero_filled(spark, counted, "batch_end", seconds, ["count"]).select(
        "batch_end", F.col("count").cast("bigint").alias("count")
    )


def batch_value_counts(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``batch_end, key, val, count`` for each distinct pair of a batch."""
    keyed = batched_pairs(lines, seconds).where(F.col("key").isNotNull())
    return count_by(keyed, ["batch_end", "key", "val"]).select("batch_end", "key", "val", "count")


def line_blocks(size: int = 1000) -> list[str | Column]:
    """What cuts the landing order of lines into blocks of at most ``size`` lines of one file."""
    return ["modified", "path", F.floor(F.col("line_no") / size)]


def batch_folds(lines: DataFrame, seconds: int = BATCH_SECONDS, separator: str = "****") -> DataFrame:
    """``batch_end, folded``: a batch's raw lines joined in landing order, block by block of each file."""
    batched = lines.withColumn("batch_end", batch_end("modified", seconds))
    slices = text_slices(batched, ["batch_end"], line_blocks(), ["line_no"], "value", separator)
    return joined_slices(slices, ["batch_end"], separator).select("batch_end", "folded")


def union_of(first: DataFrame, second: DataFrame) -> DataFrame:
    """Bag union by column name: duplicates are kept."""
    return first.select(*LINE_COLUMNS).unionByName(second.select(*LINE_COLUMNS))


def spread_batches(lines: DataFrame, partitions: int = 8, seconds: int = BATCH_SECONDS, show: int = 1000) -> DataFrame:
    """Deal lines out over ``partitions`` partitions and show up to ``show`` lines of each batch.

    Returns ``batch_end, partitions, partition, path, line_no, value``, where
    ``partition`` is the one that held the line and ``partitions`` the number of
    those that held any of the batch. Which lines meet where is up to Spark, so
    the dealt lines are written once and read for both.
    """
    dealt = lines.repartition(partitions).select(
        batch_end("modified", seconds).alias("batch_end"), F.spark_partition_id().alias("partition"), "path", "line_no", "value"
    )
    folder = fresh_subdir(lines.sparkSession, "spread-lines")
    dealt.write.parquet(folder)
    dealt = lines.sparkSession.read.parquet(folder)
    held = dealt.groupBy("batch_end").agg(F.count_distinct("partition").cast("int").alias("partitions"))
    # Each partition shows its share of a batch, so no task sorts a whole batch.
    place = F.row_number().over(Window.partitionBy("batch_end", "partition").orderBy("path", "line_no"))
    shown = dealt.withColumn("_place", place).join(held, "batch_end").where(F.col("_place") <= F.floor(F.lit(show) / F.col("partitions")))
    return shown.select("batch_end", "partitions", "partition", "path", "line_no", "value")


def identity_with_log(batch: DataFrame) -> DataFrame:
    """The table unchanged, after logging its columns (no action is run)."""
    log.info("transforming a batch with columns %s", batch.columns)
    return batch


def transform_lines(lines: DataFrame, fn: Callable[[DataFrame], DataFrame] = identity_with_log) -> DataFrame:
    """Apply a table-to-table function to a batch of lines."""
    return fn(lines.select(*LINE_COLUMNS))


def parse_with_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted pairs ``path, line_no, modified, key, val`` and rejected lines with a reason."""
    checked = with_pair(lines).withColumn("reason", pair_reason())
    return split_accepted(
        checked,
        "reason",
        ["path", "line_no", "modified", "key", "val"],
        ["path", "line_no", "modified", F.col("value").alias("raw"), "reason"],
    )


def blocklist_counts(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """``entry, matches``: lines whose trimmed text equals each entry."""
    trimmed = lines.select(java_trim("value").alias("line"))
    return entry_match_counts(trimmed, "line", entries.select("entry"), "entry", "matches")


def blocklisted_lines(lines: DataFrame, entries: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``batch_end, path, line_no, line`` for each line whose trimmed text is an entry."""
    trimmed = lines.select(
        batch_end("modified", seconds).alias("batch_end"), "path", "line_no", java_trim("value").alias("line")
    )
    return matching_rows(trimmed, "line", entries.select("entry"), "entry").select("batch_end", "path", "line_no", "line")


def relandings(rows: DataFrame) -> DataFrame:
    """Files that landed more than once: ``path, first_modified, last_modified, lines, changed, added``.

    ``rows`` holds every landing of every line. ``changed`` counts lines that had more
    than one text, ``added`` those that were not there when the file first landed.
    """
    lines = rows.groupBy("path", "line_no").agg(
        F.min("modified").alias("first"), F.max("modified").alias("last"), F.count(F.lit(1)).alias("rows"),
        (F.min("value") != F.max("value")).cast("int").alias("changed"),
    )
    # Lines that appeared at one time are put together first, so a long file is combined before the shuffle.
    times = lines.groupBy("path", "first").agg(F.max("last").alias("last"), F.max("rows").alias("rows"), F.count(F.lit(1)).alias("lines"), F.sum("changed").alias("changed"))
    files = times.groupBy("path").agg(
        F.min("first").alias("first_modified"), F.max("last").alias("last_modified"), F.sum("lines").alias("lines"),
        F.sum("changed").alias("changed"), (F.sum("lines") - F.min_by("lines", "first")).alias("added"), F.max("rows").alias("_rows"),
    )
    return files.where("first_modified <> last_modified OR _rows > 1").drop("_rows")


def token_totals(lines: DataFrame) -> DataFrame:
    """``token, total``: occurrences of each trimmed space-separated token."""
    tokens = explode_tokens(lines, "value", trim_tokens=True)
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("total"))


# Jobs over the tables folder.


def lines_to_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key each landed line by its first field with the second as an integer."""
    return pairs(landed_lines(spark, tables_dir))


def map_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line trimmed."""
    return trimmed_lines(landed_lines(spark, tables_dir))


def filter_prefix(spark: SparkSession, tables_dir: str, prefix: str = "a 100") -> DataFrame:
    """Landed lines beginning with ``prefix``, per 5-second batch."""
    return prefixed_lines(landed_lines(spark, tables_dir), prefix)


def batch_reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values summed per key within each 5-second batch."""
    return batch_sums(landed_lines(spark, tables_dir))


def flat_map_self_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed lines joined with themselves within each 5-second batch."""
    return batch_self_join(landed_lines(spark, tables_dir))


def key_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and key, the value lists of a cogroup of the pairs with themselves."""
    return batch_cogroup(landed_lines(spark, tables_dir))


def batch_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per 5-second batch, 0 for empty batches."""
    return batch_counts(spark, landed_lines(spark, tables_dir))


def batch_count_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct key-value pair counted per 5-second batch."""
    return batch_value_counts(landed_lines(spark, tables_dir))


def batch_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 5-second batch folded into one string joined by ``****``."""
    return batch_folds(landed_lines(spark, tables_dir))


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two reads of the landed lines unioned as a bag: every line twice."""
    return union_of(landed_lines(spark, tables_dir), landed_lines(spark, tables_dir))


def repartition_rows(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Lines of each batch spread over eight partitions, with the number of partitions used."""
    return spread_batches(landed_lines(spark, tables_dir), partitions)


def blocklist_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines matching each blocklist entry."""
    return blocklist_counts(landed_lines(spark, tables_dir), read_table(spark, tables_dir, "blocklist"))


def line_parse_quarantine(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Landed lines typed as key and integer value; the rest written to a quarantine folder."""
    accepted, rejected = parse_with_quarantine(landed_lines(spark, tables_dir))
    rejected.write.mode("overwrite").parquet(quarantine_dir or fresh_subdir(spark, "line-quarantine"))
    return accepted


def relanded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed more than once, plain copies told from changed content."""
    return relandings(read_table(spark, tables_dir, "dropped_lines"))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feed, path, reason, lines``: rejected lines of landed and roster files, counted per file and reason."""
    landed = with_pair(landed_lines(spark, tables_dir)).select(F.lit("landed").alias("feed"), "path", pair_reason().alias("reason"))
    roster = with_person(read_table(spark, tables_dir, "roster_lines")).select(F.lit("roster").alias("feed"), "path", "reason")
    return count_by(landed.unionByName(roster).where("reason IS NOT NULL"), ["feed", "path", "reason"], "lines")


def line_stream_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each trimmed token over all landed lines."""
    return token_totals(landed_lines(spark, tables_dir))


def blocklist_stream_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines whose trimmed text is a blocklist entry, with their 5-second batch."""
    return blocklisted_lines(landed_lines(spark, tables_dir), read_table(spark, tables_dir, "blocklist"))


def transform_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines passed through the per-batch function (the identity)."""
    return transform_lines(landed_lines(spark, tables_dir))


def step_rows(steps: dict[str, DataFrame]) -> DataFrame:
    """All rows of a job with several outputs: ``step`` names the output, ``result`` is its row as JSON."""
    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("result")
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("step"), as_json) for name, df in steps.items()])


def keyed_line_stream_ops(spark: SparkSession, tables_dir: str, prefix: str = "a 100") -> DataFrame:
    """All outputs of the watched-folder job for each 5-second batch, as ``step, result``."""
    folder = fresh_subdir(spark, "landed-lines")
    landed_lines(spark, tables_dir).write.parquet(folder)  # copies are dropped once for all steps
    lines = spark.read.parquet(folder)
    return step_rows(
        {
            "cogroup": batch_cogroup(lines),
            "count": batch_counts(spark, lines),
            "count_by_value": batch_value_counts(lines),
            "prefix_filter": prefixed_lines(lines, prefix),
            "self_join": batch_self_join(lines),
            "trimmed": trimmed_lines(lines),
            "reduce_by_key": batch_sums(lines),
            "fold": batch_folds(lines),
            "repartition": spread_batches(lines),
            "transform": transform_lines(lines),
            "union": union_of(lines, lines),
            "running_totals": token_totals(lines),
        }
    )


# Reference SQL (DuckDB dialect) over the raw tables, stating what the jobs
# above return. ``TRIM_CHARS`` lists the code points U+0000 to U+0020.
TRIM_CHARS = "(" + " || ".join(f"chr({code})" for code in range(0x21)) + ")"

FIRST_LANDING_SQL = """
lines AS (
  SELECT path, line_no, modified, value FROM (
    SELECT *, row_number() OVER (PARTITION BY path, line_no ORDER BY modified, value) AS rn FROM dropped_lines
  ) WHERE rn = 1
)"""

SPACE_FIELDS_SQL = (
    "CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

PAIRS_OF_LINES_SQL = f"""
WITH {FIRST_LANDING_SQL},
fields AS (SELECT *, {SPACE_FIELDS_SQL} AS f FROM lines),
pairs AS (
  SELECT path, line_no, modified, value, len(f) AS nf,
         CASE WHEN len(f) >= 1 THEN trim(f[1], {TRIM_CHARS}) END AS key,
         CASE WHEN len(f) >= 2 AND regexp_full_match(trim(f[2], {TRIM_CHARS}), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[2], {TRIM_CHARS}) AS INTEGER) END AS val,
         make_timestamp((epoch_us(modified) // 5000000 + 1) * 5000000) AS batch_end
  FROM fields
)"""

LINES_TO_PAIRS_SQL = PAIRS_OF_LINES_SQL + "\nSELECT path, line_no, key, val FROM pairs"

MAP_TRIM_SQL = f"WITH {FIRST_LANDING_SQL}\nSELECT path, line_no, trim(value, {TRIM_CHARS}) AS trimmed FROM lines"

FILTER_PREFIX_SQL = f"""WITH {FIRST_LANDING_SQL}
SELECT make_timestamp((epoch_us(modified) // 5000000 + 1) * 5000000) AS batch_end, path, line_no, value
FROM lines WHERE starts_with(value, 'a 100')"""

BATCH_SUMS_SQL = PAIRS_OF_LINES_SQL + """
SELECT batch_end, key, CAST(sum(val) AS BIGINT) AS total FROM pairs WHERE key IS NOT NULL GROUP BY batch_end, key"""

BATCH_VALUE_COUNTS_SQL = PAIRS_OF_LINES_SQL + """
SELECT batch_end, key, val, count(*) AS count FROM pairs WHERE key IS NOT NULL GROUP BY batch_end, key, val"""

BATCH_COUNTS_SQL = f"""WITH {FIRST_LANDING_SQL},
b AS (SELECT epoch_us(modified) // 5000000 AS n FROM lines),
ends AS (SELECT range AS n FROM range((SELECT min(n) FROM b), (SELECT max(n) FROM b) + 1))
SELECT make_timestamp((ends.n + 1) * 5000000) AS batch_end, count(b.n) AS count
FROM ends LEFT JOIN b ON b.n = ends.n GROUP BY ends.n"""

BATCH_FOLDS_SQL = f"""WITH {FIRST_LANDING_SQL}
SELECT make_timestamp((epoch_us(modified) // 5000000 + 1) * 5000000) AS batch_end,
       string_agg(value, '****' ORDER BY modified, path, line_no) AS folded
FROM lines GROUP BY 1"""

UNION_ALL_SQL = f"""WITH {FIRST_LANDING_SQL}
SELECT path, line_no, make_timestamp(epoch_us(modified)) AS modified, value FROM lines
UNION ALL
SELECT path, line_no, make_timestamp(epoch_us(modified)) AS modified, value FROM lines"""

TRANSFORMED_LINES_SQL = f"""WITH {FIRST_LANDING_SQL}
SELECT path, line_no, make_timestamp(epoch_us(modified)) AS modified, value FROM lines"""

BATCH_SELF_JOIN_SQL = f"""WITH {FIRST_LANDING_SQL},
w AS (SELECT make_timestamp((epoch_us(modified) // 5000000 + 1) * 5000000) AS batch_end,
             trim(value, {TRIM_CHARS}) AS line FROM lines)
SELECT a.batch_end, a.line, 1 AS left_one, 1 AS right_one
FROM w a JOIN w b ON a.batch_end = b.batch_end AND a.line = b.line"""

BLOCKLIST_COUNTS_SQL = f"""WITH {FIRST_LANDING_SQL},
t AS (SELECT trim(value, {TRIM_CHARS}) AS line FROM lines)
SELECT e.entry, (SELECT count(*) FROM t WHERE t.line = e.entry) AS matches FROM blocklist e"""

BLOCKLISTED_LINES_SQL = f"""WITH {FIRST_LANDING_SQL}
SELECT make_timestamp((epoch_us(modified) // 5000000 + 1) * 5000000) AS batch_end, path, line_no,
       trim(value, {TRIM_CHARS}) AS line
FROM lines WHERE trim(value, {TRIM_CHARS}) IN (SELECT entry FROM blocklist)"""

ACCEPTED_PAIRS_SQL = PAIRS_OF_LINES_SQL + """
SELECT path, line_no, make_timestamp(epoch_us(modified)) AS modified, key, val
FROM pairs WHERE nf >= 2 AND key <> '' AND val IS NOT NULL"""

TOKEN_TOTALS_SQL = f"""WITH {FIRST_LANDING_SQL},
t AS (SELECT unnest({SPACE_FIELDS_SQL}) AS token FROM lines)
SELECT trim(token, {TRIM_CHARS}) AS token, count(*) AS total FROM t GROUP BY 1"""

RELANDED_FILES_SQL = """
WITH f AS (SELECT path, min(modified) AS a, max(modified) AS z FROM dropped_lines GROUP BY path),
l AS (
  SELECT d.path, line_no, count(*) AS n, count(DISTINCT value) AS texts, bool_or(modified = a) AS early
  FROM dropped_lines d JOIN f ON f.path = d.path GROUP BY d.path, line_no
)
SELECT f.path, make_timestamp(epoch_us(a)) AS first_modified, make_timestamp(epoch_us(z)) AS last_modified, count(*) AS lines,
       count(*) FILTER (WHERE texts > 1) AS changed, count(*) FILTER (WHERE NOT early) AS added
FROM f JOIN l ON l.path = f.path GROUP BY f.path, a, z HAVING a <> z OR max(n) > 1
"""

QUARANTINE_REPORT_SQL = PAIRS_OF_LINES_SQL + f""",
r AS (SELECT path, {SPACE_FIELDS_SQL} AS f FROM roster_lines),
p AS (
  SELECT path, len(f) AS nf, regexp_full_match(trim(f[1], {TRIM_CHARS}), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1], {TRIM_CHARS}) AS INTEGER) IS NOT NULL AS id,
         regexp_full_match(trim(f[4], {TRIM_CHARS}), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4], {TRIM_CHARS}) AS INTEGER) IS NOT NULL AS age FROM r
),
bad AS (
  SELECT 'landed' AS feed, path, CASE WHEN nf < 2 THEN 'missing field' WHEN key = '' THEN 'empty key' WHEN val IS NULL THEN 'bad integer' END AS reason FROM pairs
  UNION ALL
  SELECT 'roster', path, CASE WHEN nf < 4 THEN 'missing field' WHEN NOT id THEN 'bad id' WHEN NOT age THEN 'bad age' END FROM p
)
SELECT feed, path, reason, count(*) AS lines FROM bad WHERE reason IS NOT NULL GROUP BY ALL
"""
