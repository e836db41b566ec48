"""Flight-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def try_parse_us_date(c: Column) -> Column:
    """Parse 'M/D/YYYY' (padding optional) into a date; NULL when malformed.

    Impossible dates such as 2/30/2020 give NULL.
    """
    def part(i: int) -> Column:
        return F.split_part(c, F.lit("/"), F.lit(i)).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(3), part(1), part(2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(US_DATE_PATTERN), ts.cast("date"))


def parse_us_date(c: Column) -> Column:
    """Like :func:`try_parse_us_date`, but malformed or NULL text fails the job."""
    message = F.concat(F.lit("unparseable flight date: "), F.coalesce(c, F.lit("NULL")))
    return F.coalesce(try_parse_us_date(c), F.raise_error(message).cast("date"))


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", d).cast("date")
