"""String expressions with the exact semantics the jobs promise.

All of them are plain Spark column expressions, so they run inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: every code point from U+0000 to U+0020
# (NUL, tab, LF, CR and the other C0 controls, plus the space).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


@dataclass(frozen=True)
class Delimiter:
    """A token separator: ``pattern`` matches one separator, ``trailing`` a run at the end of text.

    ``trailing`` must be anchored with ``\\z`` (end of input); ``$`` would also
    match before a final line feed and leave separators behind.
    """

    pattern: str
    trailing: str


# Each single space U+0020; consecutive spaces give empty tokens.
SPACE = Delimiter(" ", " +\\z")
# Each single tab U+0009.
TAB = Delimiter("\t", "\t+\\z")
# Runs of space, tab, LF, VT, FF and CR (no-break spaces do not split).
WHITESPACE = Delimiter("[ \\t\\n\\x0B\\f\\r]+", "[ \\t\\n\\x0B\\f\\r]+\\z")


def java_split(text: Column | str, delimiter: Delimiter = SPACE) -> Column:
    """Split text into an array of tokens.

    Empty tokens before and between separators are kept, trailing empty tokens
    are dropped, the empty text gives one empty token and a text made only of
    separators gives no token. NULL gives NULL, which explodes to no rows.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(text, delimiter.trailing, "")
    return (
        F.when((trimmed == F.lit("")) & (text != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, delimiter.pattern, -1))
    )


def java_trim(text: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020; inner text and no-break spaces stay."""
    text = F.col(text) if isinstance(text, str) else text
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))


def strict_int(text: Column | str) -> Column:
    """Read an optional sign and ASCII decimal digits as a 32-bit integer, else NULL.

    Out-of-range values, padding, fractions and exponents give NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike("^[+-]?[0-9]+\\z"), text.try_cast("int"))


# A decimal number: optional sign, digits with an optional point (or a point
# and digits), and an optional exponent.
_DECIMAL_NUMBER = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def decimal_number(text: Column | str) -> Column:
    """Read text as a double after trimming white space; anything that is not a decimal number gives NULL."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = java_trim(text)
    return F.when(trimmed.rlike(_DECIMAL_NUMBER), trimmed.try_cast("double"))


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD; NULL stays NULL."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(raw.cast("string"))


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the Basic Multilingual Plane count 2."""
    text = F.col(text) if isinstance(text, str) else text
    return (F.octet_length(F.encode(text, "UTF-16BE")) / F.lit(2)).cast("int")


def tagged_text(text: Column | str, number: int = 10, suffix: str = "~") -> Column:
    """The text, then the number, then the suffix; NULL text is written as ``null``."""
    text = F.col(text) if isinstance(text, str) else text
    return F.format_string("%s%d%s", text, F.lit(number), F.lit(suffix))
