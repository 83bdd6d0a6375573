"""Streams over landed lines whose results stay right when a file lands again.

A line counts as it stood when its file first landed. Files are not always read
in that order: an earlier landing may come later. :func:`line_changes` therefore
keeps the counting copy of every line and writes what changes as rows: a copy
that counts from now on has ``change`` 1, the one that it replaces -1. Counts over
these rows correct themselves. ``revision`` is 0 for the first copy of a line
that was read, and greater for those that correct it. The changes lie in a folder that any number of
streams may follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.text import SPACE, java_split, java_trim
from tidewater.operators.batches import with_sliding_window
from tidewater.sources.lines import LINE_COLUMNS
from tidewater.streaming.queries import start
from tidewater.streaming.sinks import latest_version, read_batches, write_batch_parquet

CHANGE_SCHEMA = "path STRING, line_no INT, modified TIMESTAMP, value STRING, change INT, revision INT"
# The lines of a file are kept in blocks of so many, so that a long file is no single state entry.
BLOCK_LINES = 1000


def counting_copies(lines: DataFrame) -> DataFrame:
    """Changes (``CHANGE_SCHEMA``) of the copy that counts for each (path, line_no) of a stream.

    That is the copy with the earliest ``modified``, then the smallest value by code point.
    """
    # Times travel as microseconds, which no time zone can shift.
    keyed = lines.select("path", "line_no", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), F.unix_micros("modified").alias("at"), "value")

    # Defined here so that it is shipped to the workers by value.
    def settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Each line's time and text, and how often it has been corrected.
        kept = {n: (at, text, times) for n, at, text, times in zip(*state.get)} if state.exists else {}
        replaced = {}
        for frame in frames:
            for n, at, text in zip(frame["line_no"].tolist(), frame["at"].tolist(), frame["value"].tolist()):
                if n not in kept or (at, text) < kept[n][:2]:
                    old = replaced.setdefault(n, kept.get(n))
                    kept[n] = (at, text, old[2] + 1 if old else 0)
        if replaced:
            state.update((list(kept), *map(list, zip(*kept.values()))))
            rows = [(key[0], n, *old[:2], -1, kept[n][2]) for n, old in replaced.items() if old]
            rows += [(key[0], n, *kept[n][:2], 1, kept[n][2]) for n in replaced]
            yield pd.DataFrame(rows, columns=["path", "line_no", "at", "value", "change", "revision"])

    changes = keyed.groupBy("path", "block").applyInPandasWithState(
        settle, "path STRING, line_no INT, at BIGINT, value STRING, change INT, revision INT",
        "line_nos ARRAY<INT>, ats ARRAY<BIGINT>, texts ARRAY<STRING>, revisions ARRAY<INT>", "append", GroupStateTimeout.NoTimeout,
    )
    return changes.select("path", "line_no", F.timestamp_micros("at").alias("modified"), "value", "change", "revision")


def first_copies(lines: DataFrame) -> DataFrame:
    """A stream of landed lines, each (path, line_no) once, for jobs that never take back what they wrote.

    Of copies read together the one that landed first is kept; later ones are
    dropped. A watched folder gives each file once and doesn't need this. The
    stream must be written in update mode: an aggregate in its state notes when
    each line was read, and only lines first read in a micro-batch pass with it.
    """
    now = F.current_timestamp()  # one time for a whole micro-batch, also when it is repeated
    read = lines.select(*LINE_COLUMNS, now.alias("_read"))
    copies = read.groupBy("path", "line_no").agg(
        F.min(F.struct("modified", "value")).alias("_copy"), F.min("_read").alias("_from"), F.max("_read").alias("_to")
    )
    new = copies.where((F.col("_from") == now) & (F.col("_to") == now))
    return new.select("path", "line_no", "_copy.modified", "_copy.value")


def line_changes(lines: DataFrame, folder: str, checkpoint: str, seconds: int = 5, available_now: bool = False) -> StreamingQuery:
    """Write the changes of a stream of landed lines to ``folder``, each exactly once."""
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{int(seconds)} seconds"}
    writer = counting_copies(lines).writeStream.outputMode("append").format("parquet")
    return writer.option("path", folder).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_changes(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the changes in a folder as a stream."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _tokens(changes: DataFrame) -> DataFrame:
    """``modified, change, token``: one row for each trimmed token of a changed line."""
    tokens = F.explode(F.transform(java_split("value", SPACE), lambda t: java_trim(t)))
    return changes.select("modified", "change", tokens.alias("token"))


TOKEN_TOTALS_SCHEMA = "token STRING, total BIGINT"


def running_token_totals(changes: DataFrame, folder: str, checkpoint: str, seconds: int = 5, available_now: bool = False) -> StreamingQuery:
    """Keep a running count per token in the stream's state and write every total after each batch.

    A restart continues the totals. Each micro-batch writes the full table as its own version.
    """
    totals = _tokens(changes).groupBy("token").agg(F.sum("change").alias("total"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.where("total > 0").write.mode("overwrite").parquet(f"{folder}/v={batch_id:012d}")

    return start(totals, process, checkpoint, seconds, available_now, output_mode="complete")


def latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The newest table of totals written by :func:`running_token_totals`."""
    return latest_version(spark, folder, TOKEN_TOTALS_SCHEMA)


WINDOW_COUNTS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, token STRING, count BIGINT"


def sliding_token_counts(
    changes: DataFrame, folder: str, checkpoint: str, length: int = 15, slide: int = 5, available_now: bool = False
) -> StreamingQuery:
    """Keep counts per token and sliding window, and write those that a micro-batch touched, in full.

    A count that falls to nothing is written as 0. Late files change old windows
    too. A restarted stream writes again what the unfinished batch changed.
    """
    windowed = with_sliding_window(_tokens(changes), "modified", length, slide)
    counts = windowed.groupBy("window_start", "window_end", "token").agg(F.sum("change").alias("count"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_parquet(batch, folder, batch_id)

    return start(counts, process, checkpoint, slide, available_now, output_mode="update")


def latest_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``window_start, window_end, token, one, count``: the last count written for each window and token, without zeros."""
    written = read_batches(spark, folder, WINDOW_COUNTS_SCHEMA)
    last = written.groupBy("window_start", "window_end", "token").agg(F.max_by("count", "batch_id").alias("count"))
    return last.where("count > 0").select("window_start", "window_end", "token", F.lit(1).alias("one"), "count")
