"""Quality queries: quarantine, reports, orphan keys and airport conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.plans import airports, dimensions, quality
from runway.plans.fact import fact_dim as build_fact
from runway.queries import sql_fragments as S
from runway.queries.warehouse import (
    AIRLINE_DIM_SQL,
    CANCEL_DIM_SQL,
    DELAY_GROUP_DIM_SQL,
    DIST_GROUP_DIM_SQL,
    PORT_LOC_DIM_SQL,
    STATES_DIM_SQL,
    fact_rows,
)
from runway.sources import landed, sinks


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_landed_rows(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_dictionary_lines(spark, data_dir)


def _li(c: str) -> str:
    return S.fill(S.LENIENT_INT, c)


def quarantine_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written table of landed rows failing a check, each with its first failing reason."""
    path = f"{sinks.shared_work_dir(spark, 'quarantine')}/quarantine.parquet"
    return sinks.sink_parquet(quality.quarantine_flight_rows(_rows(spark, data_dir)), path)


QUARANTINE_REASON_SQL = f"""
CASE WHEN {_li('DEP_DELAY_GROUP')} IS NULL THEN 'no_dep_delay_group'
     WHEN {_li('ARR_DELAY_GROUP')} IS NULL THEN 'no_arr_delay_group'
     WHEN {S.fill(S.US_DATE, 'FL_DATE')} IS NULL THEN 'bad_date'
     WHEN (CRS_DEP_TIME IS NOT NULL AND {S.fill(S.SCHEDULED_CLOCK, 'CRS_DEP_TIME')} IS NULL)
       OR (CRS_ARR_TIME IS NOT NULL AND {S.fill(S.SCHEDULED_CLOCK, 'CRS_ARR_TIME')} IS NULL)
       OR (DEP_TIME IS NOT NULL AND {S.fill(S.ACTUAL_CLOCK, 'DEP_TIME')} IS NULL)
       OR (ARR_TIME IS NOT NULL AND {S.fill(S.ACTUAL_CLOCK, 'ARR_TIME')} IS NULL) THEN 'bad_clock'
     WHEN (MKT_CARRIER_FL_NUM IS NOT NULL AND {_li('MKT_CARRIER_FL_NUM')} IS NULL)
       OR (DISTANCE IS NOT NULL AND {_li('DISTANCE')} IS NULL) THEN 'bad_number'
END"""

QUARANTINE_FLIGHT_ROWS_SQL = f"""
SELECT src_file, src_line, reason,
  reason IN ('no_dep_delay_group', 'no_arr_delay_group') AS dropped
FROM (SELECT src_file, src_line, {QUARANTINE_REASON_SQL} AS reason FROM ontime_rows) q
WHERE reason IS NOT NULL
"""


def duplicate_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that arrived more than once."""
    return quality.duplicate_landed_lines(_rows(spark, data_dir))


DUPLICATE_LANDED_LINES_SQL = """
SELECT src_file, src_line, count(*) AS copies FROM ontime_rows GROUP BY 1, 2 HAVING count(*) > 1
"""


def late_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines landed in a later month's file than their flight date."""
    return quality.late_landed_rows(_rows(spark, data_dir))


LATE_LANDED_ROWS_SQL = f"""
WITH lines AS (SELECT DISTINCT src_file, src_line, FL_DATE, loaded_at FROM ontime_rows),
files AS (SELECT src_file,
            CAST(date_trunc('month', min(loaded_at)) - INTERVAL 1 MONTH AS DATE) AS file_month
          FROM ontime_rows GROUP BY 1),
dated AS (SELECT src_file, src_line, loaded_at, {S.fill(S.US_DATE, 'FL_DATE')} AS flight_date
          FROM lines)
SELECT d.src_file, d.src_line, flight_date, loaded_at,
  CAST(datediff('day', flight_date, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
FROM dated d JOIN files f USING (src_file)
WHERE flight_date < file_month
"""


def restated_flight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights landed in several versions and the cleaned columns that changed."""
    return quality.restated_flight_changes(_rows(spark, data_dir))


_CHANGED = ", ".join(
    f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in quality.RESTATABLE_COLUMNS)

RESTATED_FLIGHT_CHANGES_SQL = f"""
WITH v AS (
  SELECT *,
    row_number() OVER (PARTITION BY Flight_date, C_airline, Flight_num, Origin
                       ORDER BY loaded_at, src_file, src_line) AS first_rn,
    row_number() OVER (PARTITION BY Flight_date, C_airline, Flight_num, Origin
                       ORDER BY loaded_at DESC, src_file DESC, src_line DESC) AS last_rn
  FROM ({S.CLEANED_ROWS}) c
  WHERE Flight_date IS NOT NULL AND C_airline IS NOT NULL AND Flight_num IS NOT NULL
    AND Origin IS NOT NULL),
k AS (
  SELECT Flight_date, C_airline, Flight_num, Origin,
    count(DISTINCT (src_file, src_line)) AS versions,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM v GROUP BY ALL HAVING count(DISTINCT (src_file, src_line)) > 1)
SELECT k.Flight_date, k.C_airline, k.Flight_num, k.Origin, versions, first_loaded_at,
  last_loaded_at, list_sort(list_filter([{_CHANGED}], lambda x: x IS NOT NULL)) AS changed_columns
FROM k
JOIN v f ON f.first_rn = 1 AND f.Flight_date = k.Flight_date AND f.C_airline = k.C_airline
  AND f.Flight_num = k.Flight_num AND f.Origin = k.Origin
JOIN v l ON l.last_rn = 1 AND l.Flight_date = k.Flight_date AND l.C_airline = k.C_airline
  AND l.Flight_num = k.Flight_num AND l.Origin = k.Origin
"""


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and descriptions parsed from the data dictionary."""
    return quality.column_catalog(_lines(spark, data_dir))


COLUMN_CATALOG_SQL = f"""
SELECT line_no, regexp_extract(s, '^([A-Z][A-Z0-9_]*) *:', 1) AS column_name,
  {S.STRIP_WS.format("substr(s, strpos(s, ':') + 1)")} AS description
FROM (SELECT line_no, {S.STRIP_WS.format('line')} AS s FROM dictionary_lines) t
WHERE regexp_matches(s, '^[A-Z][A-Z0-9_]* *:')
"""


def _dims(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    rows, lines = _rows(spark, data_dir), _lines(spark, data_dir)
    return {
        "airline": dimensions.airline_dim(spark, lines),
        "cancel": dimensions.cancel_dim(spark, lines),
        "port_loc": dimensions.port_loc_dim(rows),
        "states": dimensions.states_dim(rows),
        "delay_groups": dimensions.delay_group_dim(spark),
        "dist_groups": dimensions.dist_group_dim(spark),
    }


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact key values missing from their dimension, with the fact rows carrying them."""
    d = _dims(spark, data_dir)
    return quality.orphan_fact_keys(fact_rows(spark, data_dir), d["airline"], d["cancel"],
                                    d["port_loc"], d["delay_groups"], d["dist_groups"])


ORPHAN_FACT_KEYS_SQL = f"""
WITH f AS ({S.FACT_ROWS}),
pairs AS (
  SELECT 'airline' AS dimension, C_airline AS key_value FROM f
  UNION ALL SELECT 'cancel', C_cancellation FROM f
  UNION ALL SELECT 'origin', Origin FROM f
  UNION ALL SELECT 'dest', Dest FROM f
  UNION ALL SELECT 'dep_delay_group', CAST(DEP_delay_group AS VARCHAR) FROM f
  UNION ALL SELECT 'arr_delay_group', CAST(ARR_delay_group AS VARCHAR) FROM f
  UNION ALL SELECT 'distance_group', CAST(Distance_group AS VARCHAR) FROM f),
dims AS (
  SELECT 'airline' AS dimension, c_airline AS key_value FROM ({AIRLINE_DIM_SQL}) a
  UNION ALL SELECT 'cancel', c_cancel FROM ({CANCEL_DIM_SQL}) c
  UNION ALL SELECT 'origin', origin FROM ({PORT_LOC_DIM_SQL}) p
  UNION ALL SELECT 'dest', origin FROM ({PORT_LOC_DIM_SQL}) p
  UNION ALL SELECT 'dep_delay_group', CAST(delay_group AS VARCHAR) FROM ({DELAY_GROUP_DIM_SQL}) d
  UNION ALL SELECT 'arr_delay_group', CAST(delay_group AS VARCHAR) FROM ({DELAY_GROUP_DIM_SQL}) d
  UNION ALL SELECT 'distance_group', CAST(distance_group AS VARCHAR) FROM ({DIST_GROUP_DIM_SQL}) g)
SELECT dimension, key_value, count(*) AS fact_rows
FROM pairs p WHERE key_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dims d WHERE d.dimension = p.dimension
                  AND d.key_value = p.key_value)
GROUP BY 1, 2
"""


def flight_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written table of the ten warehouse quality checks with their violation counts."""
    rows = _rows(spark, data_dir)
    d = _dims(spark, data_dir)
    report = quality.flight_quality_report(
        rows, fact_rows(spark, data_dir), quality.late_landed_rows(rows),
        d["airline"], d["port_loc"], d["delay_groups"], d["dist_groups"])
    return sinks.sink_parquet(report, f"{sinks.shared_work_dir(spark, 'quality')}/quality_report.parquet")


FLIGHT_QUALITY_REPORT_SQL = f"""
WITH f AS ({S.FACT_ROWS}),
q AS (SELECT {QUARANTINE_REASON_SQL} AS reason FROM ontime_rows)
SELECT 'landed_rows' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM ontime_rows
UNION ALL SELECT 'repeated_line_copies',
  CAST(count(*) - count(DISTINCT (src_file, src_line)) AS BIGINT) FROM ontime_rows
UNION ALL SELECT 'restated_flights', CAST(count(*) AS BIGINT)
  FROM ({S.CURRENT_FLIGHTS}) c WHERE versions > 1
UNION ALL SELECT 'late_rows', CAST(count(*) AS BIGINT) FROM ({LATE_LANDED_ROWS_SQL}) l
UNION ALL SELECT 'dropped_rows', CAST(count(*) AS BIGINT) FROM q
  WHERE reason IN ('no_dep_delay_group', 'no_arr_delay_group')
UNION ALL SELECT 'quarantined_rows', CAST(count(*) AS BIGINT) FROM q WHERE reason IS NOT NULL
UNION ALL SELECT 'unknown_carrier_rows', CAST(count(*) AS BIGINT) FROM f
  WHERE C_airline NOT IN (SELECT c_airline FROM ({AIRLINE_DIM_SQL}) a)
UNION ALL SELECT 'dest_without_airport_rows', CAST(count(*) AS BIGINT) FROM f
  WHERE Dest NOT IN (SELECT origin FROM ({PORT_LOC_DIM_SQL}) p)
UNION ALL SELECT 'delay_group_without_dim_rows', CAST(count(*) AS BIGINT) FROM f
  WHERE DEP_delay_group NOT IN (SELECT delay_group FROM ({DELAY_GROUP_DIM_SQL}) d)
     OR ARR_delay_group NOT IN (SELECT delay_group FROM ({DELAY_GROUP_DIM_SQL}) d)
UNION ALL SELECT 'distance_group_without_dim_rows', CAST(count(*) AS BIGINT) FROM f
  WHERE Distance_group IS NOT NULL
    AND Distance_group NOT IN (SELECT distance_group FROM ({DIST_GROUP_DIM_SQL}) g)
"""


def star_join_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row joined to all its dimensions, unmatched keys kept with NULLs."""
    d = _dims(spark, data_dir)
    return quality.star_join_flights(build_fact(_rows(spark, data_dir)), d["airline"],
                                     d["cancel"], d["port_loc"], d["states"],
                                     d["delay_groups"], d["dist_groups"])


STAR_JOIN_FLIGHTS_SQL = f"""
SELECT f.*, a.airline_name, c.cancel_des, p.origin_state_abr, s.origin_state_nm,
  dd.delay_time_range_in_min AS dep_delay_label, ad.delay_time_range_in_min AS arr_delay_label,
  g.distance_range_in_miles AS distance_label
FROM ({S.FACT_ROWS}) f
LEFT JOIN (SELECT c_airline, min(airline_name) AS airline_name FROM ({AIRLINE_DIM_SQL}) x
           GROUP BY 1) a ON f.C_airline = a.c_airline
LEFT JOIN (SELECT c_cancel, min(cancel_des) AS cancel_des FROM ({CANCEL_DIM_SQL}) x
           GROUP BY 1) c ON f.C_cancellation = c.c_cancel
LEFT JOIN (SELECT origin, min(origin_state_abr) AS origin_state_abr FROM ({PORT_LOC_DIM_SQL}) x
           GROUP BY 1) p ON f.Origin = p.origin
LEFT JOIN (SELECT origin_state_abr, min(origin_state_nm) AS origin_state_nm
           FROM ({STATES_DIM_SQL}) x GROUP BY 1) s ON p.origin_state_abr = s.origin_state_abr
LEFT JOIN ({DELAY_GROUP_DIM_SQL}) dd ON f.DEP_delay_group = dd.delay_group
LEFT JOIN ({DELAY_GROUP_DIM_SQL}) ad ON f.ARR_delay_group = ad.delay_group
LEFT JOIN ({DIST_GROUP_DIM_SQL}) g ON f.Distance_group = g.distance_group
"""


def complete_airport_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per airport seen as origin or destination, most common spelling and state."""
    return airports.complete_airport_dim(_rows(spark, data_dir))


_SIDES = f"""
sides AS (
  SELECT ORIGIN AS code, {S.STRIP_WS.format("split_part(ORIGIN_CITY_NAME, ',', 1)")} AS city,
         ORIGIN_STATE_ABR AS state, 1 AS o, 0 AS d FROM lines
  UNION ALL
  SELECT DEST, {S.STRIP_WS.format("split_part(DEST_CITY_NAME, ',', 1)")}, DEST_STATE_ABR, 0, 1
  FROM lines)"""

COMPLETE_AIRPORT_DIM_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (src_file, src_line) * FROM ontime_rows),
{_SIDES},
cities AS (SELECT code, city, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, city)
             AS rn FROM sides GROUP BY code, city),
states AS (SELECT code, state, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, state)
             AS rn FROM sides GROUP BY code, state)
SELECT s.code, c.city, t.state AS state_abr, CAST(sum(o) AS BIGINT) AS as_origin,
  CAST(sum(d) AS BIGINT) AS as_dest
FROM sides s JOIN cities c ON c.code = s.code AND c.rn = 1
JOIN states t ON t.code = s.code AND t.rn = 1
GROUP BY s.code, c.city, t.state
"""


def conform_airports_to_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seen airport code checked against the airport reference list."""
    return airports.conform_airports_to_lookup(
        airports.complete_airport_dim(_rows(spark, data_dir)),
        landed.read_airport_lookup(spark, data_dir))


CONFORM_AIRPORTS_TO_LOOKUP_SQL = f"""
SELECT a.code, a.city, l.code IS NOT NULL AS in_lookup, l.airport_id, l.city_name AS lookup_city,
  CASE WHEN l.code IS NOT NULL THEN lower({S.STRIP_WS.format('a.city')})
                                  = lower({S.STRIP_WS.format('l.city_name')}) END AS city_matches
FROM ({COMPLETE_AIRPORT_DIM_SQL}) a LEFT JOIN airport_lookup l ON a.code = l.code
"""


def airport_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city spelling of every origin, with counts and sightings."""
    return airports.airport_city_spellings(_rows(spark, data_dir))


AIRPORT_CITY_SPELLINGS_SQL = """
SELECT origin, city_text, lines, first_seen, last_seen,
  count(*) OVER (PARTITION BY origin) AS spellings
FROM (SELECT ORIGIN AS origin, ORIGIN_CITY_NAME AS city_text, count(*) AS lines,
        min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
      FROM (SELECT DISTINCT ON (src_file, src_line) * FROM ontime_rows) l GROUP BY 1, 2) p
"""
