"""Queries on stored tables that keep history or are updated file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.plans import airport_history as plans
from runway.plans import airports, merges, monthly_flights
from runway.plans.current import current_flights
from runway.queries import sql_fragments as S
from runway.queries.flights import CUR
from runway.sources import csv_lines, landed, sinks


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    state = sinks.shared_work_dir(spark, "airport-history")
    merges.merge_new_files(spark, landed.read_landed_rows(spark, data_dir), state, plans.merge_airport_history)
    return merges.stored_table(spark, state)


def airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city and state an airport was listed under, and when each was valid."""
    return _history(spark, data_dir).select(*plans.HISTORY_COLUMNS)


_VERSIONS = f"""
listed AS (
  SELECT ORIGIN AS origin, src_file AS started_by, file_loaded AS valid_from,
    {S.STRIP_WS.format("split_part(ORIGIN_CITY_NAME, ',', 1)")} AS origin_city_name, ORIGIN_STATE_ABR AS origin_state_abr
  FROM (SELECT *, min(loaded_at) OVER (PARTITION BY src_file) AS file_loaded FROM ontime_rows) r
  QUALIFY row_number() OVER (PARTITION BY src_file, ORIGIN ORDER BY loaded_at DESC, src_line DESC) = 1),
versions AS (
  SELECT *, CAST(row_number() OVER o AS INTEGER) AS version, lead(valid_from) OVER o AS valid_to
  FROM (SELECT *, lag((origin_city_name, origin_state_abr)) OVER (PARTITION BY origin ORDER BY valid_from, started_by)
          IS DISTINCT FROM (origin_city_name, origin_state_abr) AS differs FROM listed) l
  WHERE differs WINDOW o AS (PARTITION BY origin ORDER BY valid_from, started_by))
"""

AIRPORT_HISTORY_SQL = f"""
WITH {_VERSIONS}
SELECT origin, version, origin_city_name, origin_state_abr, valid_from, valid_to FROM versions
"""


def flights_with_airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current flight with its airports as they were listed when it was loaded."""
    rows = landed.read_landed_rows(spark, data_dir)
    return plans.flights_with_airport_history(current_flights(rows), rows, _history(spark, data_dir))


FLIGHTS_WITH_AIRPORT_HISTORY_SQL = f"""
WITH {_VERSIONS},
files AS (SELECT src_file, min(loaded_at) AS file_loaded FROM ontime_rows GROUP BY 1),
flights AS (SELECT * FROM (SELECT Flight_date, C_airline, Flight_num, Origin, Dest, src_file FROM {CUR}) c JOIN files USING (src_file))
SELECT Flight_date, C_airline, Flight_num, f.Origin, Dest, src_file,
  o.version AS origin_version, o.origin_city_name, o.origin_state_abr,
  d.version AS dest_version, d.origin_city_name AS dest_city_name, d.origin_state_abr AS dest_state_abr
FROM flights f
LEFT JOIN versions o ON o.origin = f.Origin AND (o.valid_from, o.started_by) <= (file_loaded, src_file)
LEFT JOIN versions d ON d.origin = f.Dest AND (d.valid_from, d.started_by) <= (file_loaded, src_file)
QUALIFY row_number() OVER (PARTITION BY Flight_date, C_airline, Flight_num, f.Origin ORDER BY o.version DESC, d.version DESC) = 1
"""


def csv_files_into_monthly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load newly delivered CSV files into the stored current flights; return what each changed, by month."""
    state = sinks.shared_work_dir(spark, "monthly-flights")
    first = monthly_flights.store_by_month(spark, landed.read_landed_rows(spark, data_dir), state)
    lines = landed.read_table(spark, data_dir, "raw_csv_lines")
    monthly_flights.load_files(spark, csv_lines.flight_rows(lines), lines.select("src_file"), state)
    return monthly_flights.load_report(spark, state).where(f"run > {first}").drop("run")


def city_spelling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings of the flight rows and the reference cities up to two edits away."""
    return airports.city_spelling_matches(landed.read_landed_rows(spark, data_dir),
                                          landed.read_airport_lookup(spark, data_dir))
