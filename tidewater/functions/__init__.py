"""Column expressions shared by all jobs (string splitting, trimming, parsing)."""

from tidewater.functions.text import (
    CONTROL_AND_SPACE,
    SPACE,
    TAB,
    WHITESPACE,
    Delimiter,
    decimal_number,
    decode_utf8,
    java_split,
    java_trim,
    strict_int,
    tagged_text,
    utf16_length,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "SPACE",
    "TAB",
    "WHITESPACE",
    "Delimiter",
    "decimal_number",
    "decode_utf8",
    "java_split",
    "java_trim",
    "strict_int",
    "tagged_text",
    "utf16_length",
]
