"""Lines of text files landed in a watched folder.

A landed line is ``(path, line_no, modified, value)``: the file, its 1-based
line number, the file's modification time and the raw text of the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamReader

LINE_SCHEMA = "path STRING, line_no INT, modified TIMESTAMP, value STRING"
LINE_COLUMNS = ["path", "line_no", "modified", "value"]


def first_landing(lines: DataFrame) -> DataFrame:
    """Keep each (path, line_no) once, from the first landing of its file.

    A file stream does not read a path it has already seen, so a file dropped
    again keeps the lines of its first landing (earliest ``modified``; ties by
    text). Partitioned by (path, line_no), which is close to unique, so no
    task receives a hot group.
    """
    order = Window.partitionBy("path", "line_no").orderBy("modified", "value")
    return (
        lines.select(*LINE_COLUMNS)
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def lines_from_files(files: DataFrame) -> DataFrame:
    """Turn whole files (``path``, ``modified``, ``content``) into landed lines.

    Lines end at LF; a CR before it stays part of the line, and a final line
    terminator does not start an extra empty line.
    """
    body = F.regexp_replace("content", "\\n\\z", "")
    return files.select(
        "path",
        "modified",
        F.posexplode(F.split(body, "\\n", -1)).alias("pos", "value"),
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "modified", "value")


def _block_rows(text: DataFrame) -> DataFrame:
    """Lines of text files with the file block that they were read from."""
    return text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("_block"), "value",
    )


def numbered_lines(rows: DataFrame) -> DataFrame:
    """Landed lines from rows that were read block by block: a line's number follows from the counts of the blocks before it.

    However long a file is, no task holds more than it reads.
    """
    rows = rows.withColumn("_at", F.monotonically_increasing_id())  # in the order of reading within a block
    blocks = rows.groupBy("path", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("path", "_block", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = rows.join(blocks, ["path", "_block"])
    return numbered.select("path", (F.col("_at") + F.col("_shift")).cast("int").alias("line_no"), "modified", "value")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every text file of a folder as landed lines (bounded); long files are read in parts.

    Lines end at LF; a CR before it stays part of the line. An empty file has none.
    """
    return numbered_lines(_block_rows(spark.read.option("lineSep", "\n").text(folder)))


def _watched(spark: SparkSession, max_files_per_trigger: int | None, **options: str) -> DataStreamReader:
    reader = spark.readStream.options(**options)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader


def read_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder and stream the lines of each new file once.

    Each file is read whole, so that lines are numbered within the stream. For
    files that don't fit into a task's memory use :func:`read_blocks_stream`.
    """
    files = _watched(spark, max_files_per_trigger).text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("content"),
    )
    return lines_from_files(files)


def read_blocks_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder of files of any length; pass each micro-batch, which has whole files, to :func:`numbered_lines`."""
    return _block_rows(_watched(spark, max_files_per_trigger, lineSep="\n").text(folder))
