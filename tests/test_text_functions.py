"""Splitting, trimming and parsing rules, on rows built here."""

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import (
    SPACE,
    TAB,
    WHITESPACE,
    decimal_number,
    decode_utf8,
    java_split,
    java_trim,
    strict_int,
    tagged_text,
    utf16_length,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_on_each_space(spark):
    got = one_column(spark, ["x y  ", " x", "x  y", "", "  ", None], lambda c: java_split(c, SPACE))
    assert got == [["x", "y"], ["", "x"], ["x", "", "y"], [""], [], None]


def test_split_on_whitespace_runs(spark):
    got = one_column(spark, [" x\t\ny ", "x\xa0y", "a \n", "\t\r\n"], lambda c: java_split(c, WHITESPACE))
    assert got == [["", "x", "y"], ["x\xa0y"], ["a"], []]


def test_trailing_separator_before_final_newline_is_kept(spark):
    # A space followed by a line feed is not a trailing run of spaces.
    assert one_column(spark, ["a \n"], lambda c: java_split(c, SPACE)) == [["a", "\n"]]


def test_split_on_tabs(spark):
    got = one_column(spark, ["a\t\tb c\t", "\t", ""], lambda c: java_split(c, TAB))
    assert got == [["a", "", "b c"], [], [""]]


def test_trim_strips_controls_but_not_no_break_space(spark):
    got = one_column(spark, ["\t x\0\0", "\xa0x\xa0", " a b \r", None], java_trim)
    assert got == ["x", "\xa0x\xa0", "a b", None]


def test_strict_int(spark):
    got = one_column(spark, ["12", "+5", "-007", "7.5", "1e3", "", "abc", "2147483648", " 1", None], strict_int)
    assert got == [12, 5, -7, None, None, None, None, None, None, None]


def test_decimal_number(spark):
    got = one_column(spark, ["21", " 21", "7.5", "1e2", "-3", "abc", "", None, "19.0", ".5", "NaN"], decimal_number)
    assert got == [21.0, 21.0, 7.5, 100.0, -3.0, None, None, None, 19.0, 0.5, None]


def test_utf16_length_counts_surrogate_pairs(spark):
    got = one_column(spark, ["x\U0001F600", "abc", "", None, "é"], utf16_length)
    assert got == [3, 3, 0, None, 1]


def test_tagged_text_writes_null(spark):
    assert one_column(spark, ["a", None], tagged_text) == ["a10~", "null10~"]


@pytest.mark.parametrize(
    "raw",
    [b"ab\xffcd", b"\xe2\x82", b"x\xe2\x82y", b"\xf0\x9f\x98", "é😀".encode(), b""],
)
def test_decode_replaces_invalid_bytes(spark, raw):
    got = one_column(spark, [bytearray(raw)], decode_utf8, "binary")
    assert got == [raw.decode("utf-8", "replace")]
