"""The fact table: landed flight rows cleaned into warehouse columns.

Every landed row is numbered in landing order (file name, then line) before
anything is filtered, so ids have gaps where rows are dropped and identical
copies of a line take consecutive ids. A row is kept only when both delay
groups read as integers, which in practice drops cancelled and diverted
flights: a flight that never arrived has no arrival delay group. A kept row
whose flight date does not parse fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.clocks import actual_clock, scheduled_clock
from runway.functions.dates import parse_us_date, try_parse_us_date
from runway.functions.numbers import fixed_width_bucket, lenient_int
from runway.operators.row_id import sequential_row_id
from runway.operators.rows import default_if_null
from runway.sources.landed import LINEAGE_COLUMNS, bind_job_columns

# Code given to flights that have no cancellation code: not cancelled.
NOT_CANCELLED = "O"
# Width in miles of one distance group.
DISTANCE_GROUP_MILES = 250

FACT_COLUMNS = [
    "flight_id", "Flight_date", "C_airline", "Flight_num", "CRS_ARR_time", "CRS_DEP_time",
    "DEP_time", "ARR_time", "DEP_delay_group", "ARR_delay_group", "Origin", "Dest",
    "C_cancellation", "Distance_group",
]
# Fact columns other than the id, in fact order.
CLEAN_COLUMNS = FACT_COLUMNS[1:]


def cleaned_columns(strict_date: bool = True) -> dict[str, Column]:
    """Fact expressions over the raw job fields, in fact column order (no id).

    With ``strict_date`` an unparseable FL_DATE fails the job; otherwise it
    gives a NULL Flight_date.
    """
    date = parse_us_date if strict_date else try_parse_us_date
    return {
        "Flight_date": date(F.col("FL_DATE")),
        "C_airline": F.col("MKT_UNIQUE_CARRIER"),
        "Flight_num": lenient_int(F.col("MKT_CARRIER_FL_NUM")),
        "CRS_ARR_time": scheduled_clock(F.col("CRS_ARR_TIME")),
        "CRS_DEP_time": scheduled_clock(F.col("CRS_DEP_TIME")),
        "DEP_time": actual_clock(F.col("DEP_TIME")),
        "ARR_time": actual_clock(F.col("ARR_TIME")),
        "DEP_delay_group": lenient_int(F.col("DEP_DELAY_GROUP")),
        "ARR_delay_group": lenient_int(F.col("ARR_DELAY_GROUP")),
        "Origin": F.col("ORIGIN"),
        "Dest": F.col("DEST"),
        "C_cancellation": default_if_null(F.col("CANCELLATION_CODE"), NOT_CANCELLED),
        "Distance_group": fixed_width_bucket(F.col("DISTANCE"), DISTANCE_GROUP_MILES),
    }


def has_delay_groups() -> Column:
    """True when both delay groups of a raw row read as integers."""
    return (lenient_int(F.col("DEP_DELAY_GROUP")).isNotNull()
            & lenient_int(F.col("ARR_DELAY_GROUP")).isNotNull())


def clean_rows(rows: DataFrame, keep: list[str] | None = None,
               strict_date: bool = True) -> DataFrame:
    """Raw rows with the cleaned fact columns, plus the raw ``keep`` columns.

    No row is dropped and no id is assigned.
    """
    exprs = cleaned_columns(strict_date)
    return rows.select(*(keep or []), *[e.alias(n) for n, e in exprs.items()])


def fact_dim(rows: DataFrame, lineage: bool = False) -> DataFrame:
    """Build the fact table from landed rows (any column case, extra columns ignored).

    With ``lineage``, each row also names its ``src_file`` and ``src_line``.
    """
    origin = LINEAGE_COLUMNS if lineage else []
    bound = bind_job_columns(rows)
    numbered = sequential_row_id(bound, ["src_file", "src_line"], id_col="flight_id")
    exprs = cleaned_columns()
    lenient = {n: e for n, e in exprs.items() if n != "Flight_date"}
    cleaned = numbered.select("flight_id", "FL_DATE", *origin, *[e.alias(n) for n, e in lenient.items()])
    kept = cleaned.where(F.col("DEP_delay_group").isNotNull()
                         & F.col("ARR_delay_group").isNotNull())
    # The date check sits above the filter, so only kept rows can fail the job.
    return kept.select(
        "flight_id", parse_us_date(F.col("FL_DATE")).alias("Flight_date"),
        *FACT_COLUMNS[2:], *origin)
