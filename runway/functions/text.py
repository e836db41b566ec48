"""String functions for the free-text data dictionary and city names.

All are ``Column -> Column`` built on JVM-side expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from dictionary text: every Unicode White_Space
# character (tab, line feed, carriage return, no-break and wide spaces)
# plus the ASCII separator controls 0x1C-0x1F, which Python's str.strip
# also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
_EDGE_WS = r"(?U)^" + _WS + r"+|" + _WS + r"+\z"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space, keeping inner white space."""
    return F.regexp_replace(c, _EDGE_WS, "")


def strip_quotes(c: Column) -> Column:
    """Delete every ASCII apostrophe, inner ones included."""
    return F.translate(c, "'", "")


def clean_field(c: Column) -> Column:
    """Dictionary field cleaning: drop apostrophes, then trim white space."""
    return strip_whitespace(strip_quotes(c))


def first_token(c: Column, sep: str = ",") -> Column:
    """Text before the first separator, untrimmed; the whole text when absent."""
    return F.substring_index(c, sep, 1)


def zero_pad(c: Column, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters; longer text is cut to ``width``."""
    return F.lpad(c, width, "0")


def extract_parenthesized(c: Column) -> Column:
    """First non-empty run of characters other than ')' that follows a '('.

    The run ends before the next ')' or at the end of the text. NULL when
    there is no such run.
    """
    inner = F.regexp_extract(c, r"[(]([^)]+)", 1)
    return F.when(c.rlike(r"[(][^)]"), inner)


def split_key_value(c: Column, sep: str = ":") -> tuple[Column, Column, Column]:
    """Split at ``sep`` into (key, value, has_sep).

    key is the first field and value the second, each cleaned by
    :func:`clean_field`; text after a second separator is dropped. has_sep
    is false when the text holds no separator, in which case value is NULL.
    """
    parts = F.split(c, "[" + sep + "]", -1)
    has_sep = F.size(parts) >= 2
    key = clean_field(F.element_at(parts, 1))
    value = F.when(has_sep, clean_field(F.try_element_at(parts, F.lit(2))))
    return key, value, has_sep


def remove_final_cr(c: Column) -> Column:
    """Drop one trailing carriage return, so CRLF and LF files read alike."""
    return F.regexp_replace(c, r"\r\z", "")
