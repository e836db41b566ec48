"""Airport dimension with history: how each airport was listed, and when.

Every landed file lists an origin once, by the origin's last row in it. A
listing that differs from the one before ends that version and starts the
next. Files are merged into the stored history in the order they were loaded,
so merging them one by one or many at once gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.functions.text import first_token, strip_whitespace
from runway.operators.latest import latest_struct_agg
from runway.plans.current import FLIGHT_KEY

HISTORY_COLUMNS = ["origin", "version", "origin_city_name", "origin_state_abr", "valid_from", "valid_to"]
_LISTED = ["origin_city_name", "origin_state_abr"]


def _listings(rows: DataFrame) -> DataFrame:
    """Each file's listing of every origin, with the time the file was first loaded at."""
    latest = rows.groupBy(F.col("src_file").alias("started_by"), F.col("ORIGIN").alias("origin")).agg(
        F.min("loaded_at").alias("_first"),
        latest_struct_agg(["loaded_at", "src_line"], ["ORIGIN_CITY_NAME", "ORIGIN_STATE_ABR"], "_latest"))
    return latest.select(
        "origin", strip_whitespace(first_token(F.col("_latest.ORIGIN_CITY_NAME"))).alias("origin_city_name"),
        F.col("_latest.ORIGIN_STATE_ABR").alias("origin_state_abr"),
        F.min("_first").over(Window.partitionBy("started_by")).alias("valid_from"), "started_by",
    ).where(F.col("origin").isNotNull())


def merge_airport_history(rows: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Merge newly landed files into an earlier result of this function.

    Output: :data:`HISTORY_COLUMNS` and ``started_by``, the file that started
    the version. ``valid_to`` is NULL for an origin's latest version. Files
    count as later than all merged before, whatever their load times say.
    """
    listed = _listings(rows).withColumn("version", F.lit(None).cast("int"))
    if history is not None:
        listed = listed.unionByName(history.where(F.col("valid_to").isNull()).drop("valid_to"))
    # The open version comes first, then the new files.
    in_order = Window.partitionBy("origin").orderBy(F.col("version").isNull(), "valid_from", "started_by")
    as_listed = F.struct(*_LISTED)
    differs = F.row_number().over(in_order).eqNullSafe(1) | ~F.lag(as_listed).over(in_order).eqNullSafe(as_listed)
    versions = listed.withColumn("_differs", differs).where("_differs")
    number = F.coalesce(F.first("version").over(in_order), F.lit(1)) + F.row_number().over(in_order) - 1
    merged = versions.select("origin", number.alias("version"), *_LISTED, "valid_from",
                             F.lead("valid_from").over(in_order).alias("valid_to"), "started_by")
    if history is None:
        return merged
    return history.where(F.col("valid_to").isNotNull()).select(*merged.columns).unionByName(merged)


def flights_with_airport_history(current: DataFrame, rows: DataFrame, history: DataFrame) -> DataFrame:
    """Current flights with both airports as they were listed when the flight's file was loaded.

    An airport's versions travel as one sorted array, so each flight meets one
    row per airport and no later version.
    """
    files = rows.groupBy("src_file").agg(F.min("loaded_at").alias("_loaded"))
    place = [F.col("valid_from"), F.col("started_by")]
    versions = history.groupBy("origin").agg(F.sort_array(F.collect_list(
        F.struct(*place, "version", *_LISTED))).alias("_versions"))

    def as_listed(side: str) -> list[Column]:
        known = F.filter(f"_{side}_versions", lambda v: F.struct(v["valid_from"], v["started_by"])
                         <= F.struct(F.col("_loaded").alias("valid_from"), F.col("src_file").alias("started_by")))
        found = F.try_element_at(known, F.lit(-1))
        return [found["version"].alias(f"{side}_version"), found["origin_city_name"].alias(f"{side}_city_name"),
                found["origin_state_abr"].alias(f"{side}_state_abr")]

    flights = current.select(*FLIGHT_KEY, "Dest", "src_file").join(files, "src_file")
    for side, code in (("origin", "Origin"), ("dest", "Dest")):
        flights = flights.join(versions.select(F.col("origin").alias("_code"), F.col("_versions").alias(
            f"_{side}_versions")), F.col(code) == F.col("_code"), "left").drop("_code")
    return flights.select(*FLIGHT_KEY, "Dest", "src_file", *as_listed("origin"), *as_listed("dest"))
