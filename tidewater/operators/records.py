"""Typing delimited text lines into records, with a quarantine for lines that do not fit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import get_type_hints

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import SPACE, java_split, java_trim, strict_int


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, trimmed; NULL when the line is shorter."""
    return java_trim(F.get(fields, index))


def with_pair(df: DataFrame, text: str = "value") -> DataFrame:
    """Add ``key`` (field 1) and ``val`` (field 2 as a 32-bit integer) of a space-delimited line.

    ``key`` is NULL when the line has no field; ``val`` is NULL when the second
    field is missing or not an integer. Further fields are ignored. Also adds
    ``_nfields`` for validation.
    """
    parts = java_split(text, SPACE)
    return (
        df.withColumn("_fields", parts)
        .withColumn("_nfields", F.size("_fields"))
        .withColumn("key", field(F.col("_fields"), 0))
        .withColumn("val", strict_int(field(F.col("_fields"), 1)))
        .drop("_fields")
    )


def pair_reason() -> Column:
    """Why a line with a pair (see :func:`with_pair`) is rejected, or NULL when it is accepted."""
    return (
        F.when(F.col("_nfields") < 2, F.lit("missing field"))
        .when(F.col("key") == "", F.lit("empty key"))
        .when(F.col("val").isNull(), F.lit("bad integer"))
    )


PERSON_SCHEMA = (
    T.StructType()
    .add("id", T.IntegerType())
    .add("name", T.StringType())
    .add("gender", T.StringType())
    .add("age", T.IntegerType())
)


@dataclass(frozen=True)
class Person:
    """One person of a roster."""

    id: int
    name: str
    gender: str
    age: int


def record_schema(record: type) -> T.StructType:
    """The schema of a record class with 32-bit integer and text properties, in name order."""
    types = {int: T.IntegerType(), str: T.StringType()}
    return T.StructType([T.StructField(name, types[kind]) for name, kind in sorted(get_type_hints(record).items())])


def with_person(df: DataFrame, text: str = "value") -> DataFrame:
    """Add ``id``, ``name``, ``gender``, ``age`` and ``reason`` for a line ``id name gender age``.

    Fields are split on each single space and trimmed; further fields are
    ignored. ``reason`` is NULL for an accepted line, else ``missing field``,
    ``bad id`` or ``bad age``; header lines are rejected as a bad id.
    """
    typed = (
        df.withColumn("_fields", java_split(text, SPACE))
        .withColumn("_nfields", F.size("_fields"))
        .withColumn("_id_text", field(F.col("_fields"), 0))
        .withColumn("_age_text", field(F.col("_fields"), 3))
        .withColumn("id", strict_int("_id_text"))
        .withColumn("name", field(F.col("_fields"), 1))
        .withColumn("gender", field(F.col("_fields"), 2))
        .withColumn("age", strict_int("_age_text"))
    )
    reason = (
        F.when(F.col("_nfields") < 4, F.lit("missing field"))
        .when(F.col("id").isNull(), F.lit("bad id"))
        .when(F.col("age").isNull(), F.lit("bad age"))
    )
    return typed.withColumn("reason", reason).drop("_fields", "_nfields", "_id_text", "_age_text")


def split_accepted(checked: DataFrame, reason: str, accepted_columns: Sequence[str],
                   rejected_columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows with a ``reason`` column into accepted rows and a quarantine.

    Every row lands on exactly one side.
    """
    accepted = checked.where(F.col(reason).isNull()).select(*accepted_columns)
    rejected = checked.where(F.col(reason).isNotNull()).select(*rejected_columns)
    return accepted, rejected


def person_text(id_: str = "id", name: str = "name", gender: str = "gender", age: str = "age") -> Column:
    """Render a person as ``Person [id=…, name=…, gender=…, age=…]`` with plain values."""
    return F.format_string(
        "Person [id=%s, name=%s, gender=%s, age=%s]",
        F.col(id_).cast("string"),
        F.col(name),
        F.col(gender),
        F.col(age).cast("string"),
    )
