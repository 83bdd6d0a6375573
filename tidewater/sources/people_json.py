"""JSON-lines records with an inferred schema and a corrupt-record column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import fresh_subdir

CORRUPT = "_corrupt_record"

# Options shared by inference and parsing: single-quoted strings and names
# are accepted; malformed text is kept whole in the corrupt-record column.
JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}
RECORD_SEPARATOR = "\x1e"


def non_blank(lines: DataFrame, text: str = "value") -> DataFrame:
    """Drop lines that hold only JSON white space (they are not records)."""
    return lines.where(F.btrim(F.col(text), F.lit(" \t\r\n")) != F.lit(""))


def read_json_lines(spark: SparkSession, lines: DataFrame, text: str = "value", sampling_ratio: float = 1.0) -> DataFrame:
    """Infer a schema from the JSON strings in ``lines[text]``, then parse them all with it.

    Columns are the union of the fields in code-point order, after the
    corrupt-record column. Scalars are text and numbers keep their literal text,
    which Spark's reader does for files only: the strings are therefore written once,
    parted by a character that JSON doesn't allow in a text. A malformed line
    gives NULL fields and its text in ``_corrupt_record``.
    """
    folder = fresh_subdir(spark, "json-lines")
    non_blank(lines, text).select(text).write.option("lineSep", RECORD_SEPARATOR).text(folder)
    reader = spark.read.options(**JSON_OPTIONS).option("lineSep", RECORD_SEPARATOR)
    inferred = reader.option("primitivesAsString", "true").option("samplingRatio", str(sampling_ratio)).json(folder).schema
    fields = sorted((f for f in inferred.fields if f.name != CORRUPT), key=lambda f: f.name)
    return reader.schema(T.StructType([T.StructField(CORRUPT, T.StringType()), *fields])).json(folder)
