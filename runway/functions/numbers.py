"""Lenient numeric reads of the text fields in landed flight rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted integer text: optional sign, digits, optionally '.' and any digits.
LENIENT_INT_PATTERN = r"^([+-]?[0-9]+)(?:[.][0-9]*)?\z"


def lenient_int(c: Column) -> Column:
    """Read text as an int, truncating any fraction toward zero.

    '-1.0' gives -1, '2.9' gives 2, '-0.5' gives 0. Anything else, NULL, or a
    value outside the int range gives NULL; it never fails, whatever the
    session's ANSI setting.
    """
    return F.regexp_extract(c, LENIENT_INT_PATTERN, 1).try_cast("int")


def fixed_width_bucket(c: Column, width: int = 250) -> Column:
    """floor(lenient_int(c) / width) as bigint, with no upper cap."""
    return F.floor(lenient_int(c) / F.lit(width)).cast("bigint")
