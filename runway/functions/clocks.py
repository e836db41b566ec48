"""Clock text to 'hh:mm' strings.

Scheduled clocks are written ``hhmm`` without leading zeros ('530'); actual
clocks are written as floats ('528.0'). Both are padded to a fixed width,
validated with a regular expression and re-joined with a colon. This is
independent of the session time zone and of datetime parser policy, and
never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.functions.text import zero_pad

_HHMM = r"(?:[01][0-9]|2[0-3])[0-5][0-9]"
SCHEDULED_PATTERN = r"^" + _HHMM + r"\z"
ACTUAL_PATTERN = r"^" + _HHMM + r"[.]0\z"


def _as_clock(padded: Column, pattern: str) -> Column:
    return F.when(
        padded.rlike(pattern),
        F.concat(F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 2)),
    )


def scheduled_clock(c: Column) -> Column:
    """'530' -> '05:30', '1230.0' -> '12:30'; '2400' or minute 60+ -> NULL."""
    return _as_clock(zero_pad(c, 4), SCHEDULED_PATTERN)


def actual_clock(c: Column) -> Column:
    """'528.0' -> '05:28'; text not shaped hhmm.0 after padding -> NULL."""
    return _as_clock(zero_pad(c, 6), ACTUAL_PATTERN)


def clock_hour(clock: Column) -> Column:
    """Hour (0-23) of an 'hh:mm' clock string."""
    return F.substring(clock, 1, 2).cast("int")
