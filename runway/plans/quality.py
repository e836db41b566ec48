"""Data-quality checks of the landed rows and the warehouse built from them.

Checks are row-level expressions and anti-joins against dimension keys, so
each one is a single scan with a map-side-combined count. Dimension tables
are small, but only the generated bands (fixed at 26 and 189 rows) are
broadcast explicitly; the others are left to adaptive execution, which
broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.clocks import actual_clock, scheduled_clock
from runway.functions.dates import try_parse_us_date
from runway.functions.numbers import lenient_int
from runway.functions.text import strip_whitespace
from runway.operators.latest import LANDING_ORDER
from runway.plans.airports import distinct_lines
from runway.plans.current import FLIGHT_KEY, keyed_versions

# Quarantine reasons, in the order they are checked.
QUARANTINE_REASONS = ["no_dep_delay_group", "no_arr_delay_group", "bad_date", "bad_clock",
                      "bad_number"]
# Reasons whose rows the fact load drops.
DROPPING_REASONS = QUARANTINE_REASONS[:2]


def _unreadable(raw: str, parsed: Column) -> Column:
    return F.col(raw).isNotNull() & parsed.isNull()


def quarantine_reason() -> Column:
    """The first failing check of a raw landed row, NULL when it passes them all."""
    bad_clock = (_unreadable("CRS_DEP_TIME", scheduled_clock(F.col("CRS_DEP_TIME")))
                 | _unreadable("CRS_ARR_TIME", scheduled_clock(F.col("CRS_ARR_TIME")))
                 | _unreadable("DEP_TIME", actual_clock(F.col("DEP_TIME")))
                 | _unreadable("ARR_TIME", actual_clock(F.col("ARR_TIME"))))
    bad_number = (_unreadable("MKT_CARRIER_FL_NUM", lenient_int(F.col("MKT_CARRIER_FL_NUM")))
                  | _unreadable("DISTANCE", lenient_int(F.col("DISTANCE"))))
    checks = [
        lenient_int(F.col("DEP_DELAY_GROUP")).isNull(),
        lenient_int(F.col("ARR_DELAY_GROUP")).isNull(),
        try_parse_us_date(F.col("FL_DATE")).isNull(),
        bad_clock,
        bad_number,
    ]
    out = F.when(checks[0], QUARANTINE_REASONS[0])
    for cond, reason in zip(checks[1:], QUARANTINE_REASONS[1:]):
        out = out.when(cond, reason)
    return out


def quarantine_flight_rows(rows: DataFrame) -> DataFrame:
    """One row per landed row failing a check, with its reason and whether it is dropped."""
    flagged = rows.select("src_file", "src_line", quarantine_reason().alias("reason"))
    return (flagged.where(F.col("reason").isNotNull())
            .withColumn("dropped", F.col("reason").isin(DROPPING_REASONS)))


def late_landed_rows(rows: DataFrame) -> DataFrame:
    """Distinct lines whose flight date falls before the month their file reports.

    A file reports the calendar month before the month of its earliest
    loaded_at. The per-file table is one row per file.
    """
    lines = distinct_lines(rows)
    files = lines.groupBy("src_file").agg(F.min("loaded_at").alias("_first_load"))
    files = files.select("src_file", F.add_months(F.trunc(F.col("_first_load").cast("date"),
                                                          "month"), -1).alias("_file_month"))
    dated = lines.select("src_file", "src_line", "loaded_at",
                         try_parse_us_date(F.col("FL_DATE")).alias("flight_date"))
    late = dated.join(files, "src_file").where(F.col("flight_date") < F.col("_file_month"))
    return late.select("src_file", "src_line", "flight_date", "loaded_at",
                       F.datediff(F.col("loaded_at").cast("date"), F.col("flight_date"))
                       .alias("lag_days"))


def duplicate_landed_lines(rows: DataFrame) -> DataFrame:
    """(src_file, src_line) pairs landed more than once, with the number of copies."""
    return (rows.groupBy("src_file", "src_line").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


# Cleaned columns compared between a flight's first and latest version.
RESTATABLE_COLUMNS = ["Dest", "CRS_DEP_time", "CRS_ARR_time", "DEP_time", "ARR_time",
                      "DEP_delay_group", "ARR_delay_group", "C_cancellation", "Distance_group"]


def restated_flight_changes(rows: DataFrame) -> DataFrame:
    """Flights landed in several versions, with the columns their latest version changed."""
    versions = keyed_versions(rows)
    order = [F.col(c).alias(f"_o{i}") for i, c in enumerate(LANDING_ORDER)]
    values = [F.col(c) for c in RESTATABLE_COLUMNS]
    version = F.struct(*order, *values)
    per_key = (versions.groupBy(*FLIGHT_KEY).agg(
        F.count_distinct("src_file", "src_line").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.min(version).alias("_first"), F.max(version).alias("_last"))
        .where(F.col("versions") > 1))
    changed = F.array(*[F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c))
                        for c in RESTATABLE_COLUMNS])
    return per_key.select(*FLIGHT_KEY, "versions", "first_loaded_at", "last_loaded_at",
                          F.array_sort(F.array_compact(changed)).alias("changed_columns"))


def _keys(dim: DataFrame, column: str, name: str) -> DataFrame:
    return dim.select(F.lit(name).alias("dimension"),
                      F.col(column).cast("string").alias("key_value")).distinct()


def orphan_fact_keys(fact_rows: DataFrame, airline: DataFrame, cancel: DataFrame,
                     port_loc: DataFrame, delay_groups: DataFrame, dist_groups: DataFrame
                     ) -> DataFrame:
    """Fact key values with no dimension row, per dimension, with the rows carrying them.

    Fact keys are unpivoted into (dimension, key_value) pairs and counted
    map-side first, so the anti-join sees one row per distinct value.
    """
    checked = {
        "airline": F.col("C_airline"), "cancel": F.col("C_cancellation"),
        "origin": F.col("Origin"), "dest": F.col("Dest"),
        "dep_delay_group": F.col("DEP_delay_group"), "arr_delay_group": F.col("ARR_delay_group"),
        "distance_group": F.col("Distance_group"),
    }
    pairs = fact_rows.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), c.cast("string").alias("key_value"))
        for name, c in checked.items()])).alias("p")).select("p.*")
    counts = (pairs.where(F.col("key_value").isNotNull())
              .groupBy("dimension", "key_value").agg(F.count(F.lit(1)).alias("fact_rows")))
    dims = (_keys(airline, "c_airline", "airline")
            .unionByName(_keys(cancel, "c_cancel", "cancel"))
            .unionByName(_keys(port_loc, "origin", "origin"))
            .unionByName(_keys(port_loc, "origin", "dest"))
            .unionByName(_keys(delay_groups, "delay_group", "dep_delay_group"))
            .unionByName(_keys(delay_groups, "delay_group", "arr_delay_group"))
            .unionByName(_keys(dist_groups, "distance_group", "distance_group")))
    return counts.join(dims, ["dimension", "key_value"], "left_anti")


def _flag_missing(df: DataFrame, dim: DataFrame, dim_key: str, fact_key: str,
                  flag: str, broadcast: bool = False) -> DataFrame:
    keys = dim.select(F.col(dim_key).alias(f"_{flag}_key")).distinct()
    keys = keys.withColumn(f"_{flag}_hit", F.lit(True))
    if broadcast:
        keys = F.broadcast(keys)
    joined = df.join(keys, df[fact_key] == keys[f"_{flag}_key"], "left")
    return joined.withColumn(flag, F.col(f"_{flag}_hit").isNull() & F.col(fact_key).isNotNull()) \
        .drop(f"_{flag}_key", f"_{flag}_hit")


def restated_flights(rows: DataFrame) -> DataFrame:
    """One row, ``flights``: how many flights were landed in more than one line.

    A flight has several lines if its first and last differ, which combines
    map-side, unlike a distinct count.
    """
    line = F.struct("src_file", "src_line")
    ends = keyed_versions(rows).groupBy(*FLIGHT_KEY).agg(F.min(line).alias("first"), F.max(line).alias("last"))
    return ends.agg(F.count_if(F.col("first") != F.col("last")).alias("flights"))


def _as_checks(totals: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Turn the one row of ``totals`` into a (check_name, violations) row per check."""
    cells = [cell for name, value in checks.items() for cell in (F.lit(name), value.cast("bigint"))]
    return totals.select(F.stack(F.lit(len(checks)), *cells).alias("check_name", "violations"))


def flight_quality_report(rows: DataFrame, fact_rows: DataFrame, late_rows: DataFrame,
                          airline: DataFrame, port_loc: DataFrame,
                          delay_groups: DataFrame, dist_groups: DataFrame) -> DataFrame:
    """The ten warehouse quality checks as (check_name, violations) rows, from one
    aggregate per source."""
    reason = quarantine_reason()
    landed = rows.agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("src_file", "src_line").alias("_lines"),
        F.count(reason).alias("quarantined_rows"),
        F.count(F.when(reason.isin(DROPPING_REASONS), True)).alias("dropped_rows"))
    flagged = fact_rows
    flagged = _flag_missing(flagged, airline, "c_airline", "C_airline", "no_airline")
    flagged = _flag_missing(flagged, port_loc, "origin", "Dest", "no_dest")
    flagged = _flag_missing(flagged, delay_groups, "delay_group", "DEP_delay_group", "no_dep",
                            broadcast=True)
    flagged = _flag_missing(flagged, delay_groups, "delay_group", "ARR_delay_group", "no_arr",
                            broadcast=True)
    flagged = _flag_missing(flagged, dist_groups, "distance_group", "Distance_group", "no_dist",
                            broadcast=True)
    fact_checks = flagged.agg(
        F.count(F.when(F.col("no_airline"), True)).alias("unknown_carrier_rows"),
        F.count(F.when(F.col("no_dest"), True)).alias("dest_without_airport_rows"),
        F.count(F.when(F.col("no_dep") | F.col("no_arr"), True))
        .alias("delay_group_without_dim_rows"),
        F.count(F.when(F.col("no_dist"), True)).alias("distance_group_without_dim_rows"))
    late = late_rows.agg(F.count(F.lit(1)).alias("late_rows"))
    return (_as_checks(landed, {"landed_rows": F.col("landed_rows"),
                                "repeated_line_copies": F.col("landed_rows") - F.col("_lines"),
                                "dropped_rows": F.col("dropped_rows"),
                                "quarantined_rows": F.col("quarantined_rows")})
            .unionByName(_as_checks(restated_flights(rows), {"restated_flights": F.col("flights")}))
            .unionByName(_as_checks(late, {"late_rows": F.col("late_rows")}))
            .unionByName(_as_checks(fact_checks, {c: F.col(c) for c in fact_checks.columns})))


# Shape of a column description line: an upper-case name, optional spaces, a colon.
COLUMN_LINE_PATTERN = r"(?s)^([A-Z][A-Z0-9_]*) *:(.*)\z"


def column_catalog(lines: DataFrame) -> DataFrame:
    """Column names and descriptions from dictionary lines shaped ``NAME: text``."""
    stripped = lines.select("line_no", strip_whitespace(F.col("line")).alias("_s"))
    return (stripped.where(F.col("_s").rlike(COLUMN_LINE_PATTERN))
            .select("line_no",
                    F.regexp_extract("_s", COLUMN_LINE_PATTERN, 1).alias("column_name"),
                    strip_whitespace(F.regexp_extract("_s", COLUMN_LINE_PATTERN, 2))
                    .alias("description")))


def _lookup(dim: DataFrame, key: str, value: str, key_alias: str, value_alias: str) -> DataFrame:
    """One row per key with its smallest value, so a join never multiplies fact rows."""
    return dim.groupBy(F.col(key).alias(key_alias)).agg(F.min(value).alias(value_alias))


def star_join_flights(fact: DataFrame, airline: DataFrame, cancel: DataFrame,
                      port_loc: DataFrame, states: DataFrame, delay_groups: DataFrame,
                      dist_groups: DataFrame) -> DataFrame:
    """Every fact row with the attributes of all its dimensions (left joins)."""
    out = fact.join(_lookup(airline, "c_airline", "airline_name", "_a", "airline_name"),
                    F.col("C_airline") == F.col("_a"), "left")
    out = out.join(_lookup(cancel, "c_cancel", "cancel_des", "_c", "cancel_des"),
                   F.col("C_cancellation") == F.col("_c"), "left")
    out = out.join(_lookup(port_loc, "origin", "origin_state_abr", "_p", "origin_state_abr"),
                   F.col("Origin") == F.col("_p"), "left")
    out = out.join(_lookup(states, "origin_state_abr", "origin_state_nm", "_s", "origin_state_nm"),
                   F.col("origin_state_abr") == F.col("_s"), "left")
    # The generated bands hold a fixed 189 and 26 rows: safe to broadcast.
    dep = F.broadcast(delay_groups.select(F.col("delay_group").alias("_dd"),
                                          F.col("delay_time_range_in_min").alias("dep_delay_label")))
    arr = F.broadcast(delay_groups.select(F.col("delay_group").alias("_ad"),
                                          F.col("delay_time_range_in_min").alias("arr_delay_label")))
    dist = F.broadcast(dist_groups.select(F.col("distance_group").alias("_dg"),
                                          F.col("distance_range_in_miles").alias("distance_label")))
    out = out.join(dep, F.col("DEP_delay_group") == F.col("_dd"), "left")
    out = out.join(arr, F.col("ARR_delay_group") == F.col("_ad"), "left")
    out = out.join(dist, F.col("Distance_group") == F.col("_dg"), "left")
    return out.select(*fact.columns, "airline_name", "cancel_des", "origin_state_abr",
                      "origin_state_nm", "dep_delay_label", "arr_delay_label", "distance_label")
