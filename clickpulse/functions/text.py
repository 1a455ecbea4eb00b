"""Text-field helpers for delimited records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style trim removes from both ends.
# Spark's plain ``trim`` removes only the space, so tabs and carriage returns would stay.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# DEL (U+007F): a cast trims it from the ends, but it is not part of the trimmed set.
_DEL = "\x7f"


def java_trim(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (space and control characters)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def field(parts: Column, index: int) -> Column:
    """Element ``index`` (from 0) of a split array, or null when the array is shorter."""
    return F.get(parts, F.lit(index))


def _strict(text: Column, type_name: str) -> Column:
    # try_cast parses exactly: an optional sign and ASCII digits within range, nothing else
    # (no decimal point, exponent or digit separators), whatever the ANSI setting. It also
    # trims characters up to U+0020 and DEL from the ends; the callers trim the former
    # themselves, and DEL at an end is rejected here.
    plain = ~(text.startswith(_DEL) | text.endswith(_DEL))
    return F.when(plain, text.try_cast(type_name))


def strict_long(text: Column) -> Column:
    """Parse decimal text as a 64-bit integer; null unless it is digits with an optional sign."""
    return _strict(text, "bigint")


def strict_int(text: Column) -> Column:
    """Parse decimal text as a 32-bit integer with the same rules as :func:`strict_long`."""
    return _strict(text, "int")
