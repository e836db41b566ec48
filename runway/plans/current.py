"""Current flights: one row per flight, the most recently landed version winning.

Carriers restate flights by landing them again in a later file. A flight is
identified by (Flight_date, C_airline, Flight_num, Origin) after cleaning, so
'1/5/2020' and '01/05/2020' are one flight. Rows with a NULL in the key are
ignored; a row whose date does not parse fails the job.

The merge is a single aggregate (see :mod:`runway.operators.latest`) over rows
dealt by flight key, as few flights have more than two versions. Merging batches of landed files one after
another gives the same table, because the winner of a union is the winner of
the winners, and the version count adds up over disjoint files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.operators.latest import LANDING_ORDER, latest_columns, latest_per_key
from runway.plans.fact import CLEAN_COLUMNS, clean_rows

FLIGHT_KEY = ["Flight_date", "C_airline", "Flight_num", "Origin"]
CURRENT_COLUMNS = [
    "Flight_date", "C_airline", "Flight_num", "Origin", "Dest", "CRS_DEP_time",
    "CRS_ARR_time", "DEP_time", "ARR_time", "DEP_delay_group", "ARR_delay_group",
    "C_cancellation", "Distance_group", "src_file", "loaded_at", "versions",
]
_VALUE_COLUMNS = [c for c in CLEAN_COLUMNS if c not in FLIGHT_KEY]


def keyed_versions(rows: DataFrame, raw: list[str] | None = None) -> DataFrame:
    """Cleaned rows that carry a full flight key, with lineage and ``raw`` columns."""
    keep = list(dict.fromkeys(LANDING_ORDER + (raw or [])))
    cleaned = clean_rows(rows, keep=keep)
    return cleaned.where(F.col("Flight_date").isNotNull() & F.col("C_airline").isNotNull()
                         & F.col("Flight_num").isNotNull() & F.col("Origin").isNotNull())


def current_flights(rows: DataFrame, raw: list[str] | None = None, whole: bool = False) -> DataFrame:
    """The latest version of every flight, with the winner's ``raw`` landed columns.

    Output: :data:`CURRENT_COLUMNS`, then ``src_line`` and the ``raw`` columns.
    Set ``whole`` where most of them are read.
    """
    # Dealt by key once, the rows need no second shuffle to count distinct lines.
    versions = keyed_versions(rows, raw).repartition(*FLIGHT_KEY)
    raw_values = [c for c in (raw or []) if c not in LANDING_ORDER]
    values = _VALUE_COLUMNS + LANDING_ORDER + raw_values
    count = F.count_distinct("src_file", "src_line").alias("versions")
    merge = latest_per_key if whole else latest_columns
    latest = merge(versions, FLIGHT_KEY, values, extra_aggs=[count])
    return latest.select(*CURRENT_COLUMNS, "src_line", *raw_values)


def merge_flight_batch(batch_rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge newly landed files into an earlier result of :func:`current_flights`.

    ``batch_rows`` holds whole files not merged before (see
    :func:`runway.plans.merges.merge_new_files`, which skips the others). A
    newer version replaces an older one, never the reverse, and version counts
    add up.
    """
    incoming = current_flights(batch_rows, whole=True)
    if current is None:
        return incoming
    merged = latest_per_key(current.unionByName(incoming), FLIGHT_KEY, _VALUE_COLUMNS + LANDING_ORDER,
                            extra_aggs=[F.sum("versions").alias("versions")])
    return merged.select(*CURRENT_COLUMNS, "src_line")
