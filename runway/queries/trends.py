"""Queries that follow routes, delays and published figures over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.plans import trends
from runway.plans.current import current_flights
from runway.plans.reports import CAUSE_COLUMNS
from runway.queries import sql_fragments as S
from runway.queries.flights import CUR, DELAY_CAUSE_MINUTES_BY_CARRIER_SQL, MONTH
from runway.sources import landed


def _current(spark: SparkSession, data_dir: str, raw: list[str] | None = None) -> DataFrame:
    return current_flights(landed.read_landed_rows(spark, data_dir), raw)


def route_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly on-time rate of every route, to see which recovered first after a collapse."""
    return trends.route_on_time_trend(_current(spark, data_dir))


ROUTE_ON_TIME_TREND_SQL = f"""
SELECT *, CASE WHEN arrived > 0 THEN on_time / arrived END AS on_time_rate
FROM (SELECT Origin, Dest, CAST(date_trunc('week', Flight_date) AS DATE) AS week_start, count(*) AS flights,
        count(ARR_delay_group) AS arrived, count(*) FILTER (WHERE ARR_delay_group <= 0) AS on_time
      FROM {CUR} GROUP BY 1, 2, 3) w
"""


def carrier_delay_cause_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of its monthly delay minutes each carrier owes to each cause."""
    return trends.carrier_delay_cause_share(_current(spark, data_dir, list(CAUSE_COLUMNS)))


CARRIER_DELAY_CAUSE_SHARE_SQL = f"""
WITH sums AS (
  SELECT *, carrier_min + weather_min + nas_min + security_min + late_aircraft_min AS total
  FROM ({DELAY_CAUSE_MINUTES_BY_CARRIER_SQL}) m)
""" + " UNION ALL ".join(f"""
SELECT month_start, C_airline, '{c.removesuffix("_min")}' AS cause, {c} AS minutes,
  CASE WHEN total <> 0 THEN {c} / total END AS share FROM sums""" for c in CAUSE_COLUMNS.values())


def carrier_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each carrier's network shrank and came back, month by month."""
    return trends.carrier_route_changes(_current(spark, data_dir))


CARRIER_ROUTE_CHANGES_SQL = f"""
WITH flown AS (SELECT DISTINCT C_airline, Origin, Dest, {MONTH} AS m FROM {CUR} WHERE C_cancellation = 'O'),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM flown),
routes AS (SELECT C_airline, Origin, Dest, list(m) AS flown_in FROM flown GROUP BY 1, 2, 3)
SELECT C_airline, m AS month_start, count(*) FILTER (WHERE now) AS routes,
  count(*) FILTER (WHERE now AND before) AS kept, count(*) FILTER (WHERE now AND NOT before AND ever) AS resumed,
  count(*) FILTER (WHERE now AND NOT ever) AS opened, count(*) FILTER (WHERE before AND NOT now) AS dropped
FROM (SELECT C_airline, m, list_contains(flown_in, m) AS now,
        list_contains(flown_in, CAST(m - INTERVAL 1 MONTH AS DATE)) AS before, list_min(flown_in) < m AS ever
      FROM routes, months) r
GROUP BY 1, 2
"""


def monthly_summary_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly figures as reports of the time showed them, before later restatements."""
    return trends.monthly_summary_as_published(landed.read_landed_rows(spark, data_dir))


MONTHLY_SUMMARY_AS_PUBLISHED_SQL = f"""
WITH published AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS p FROM ontime_rows),
then_current AS (
  SELECT p, r.* FROM published JOIN ({S.CLEANED_ROWS}) r ON date_trunc('month', r.loaded_at) <= p
  WHERE Flight_date IS NOT NULL AND C_airline IS NOT NULL AND Flight_num IS NOT NULL AND Origin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p, Flight_date, C_airline, Flight_num, Origin
                             ORDER BY loaded_at DESC, src_file DESC, src_line DESC) = 1)
SELECT p AS published_month, month_start, flights, cancelled, cancelled / flights AS cancel_rate, arrived, delayed,
  CASE WHEN arrived > 0 THEN delayed / arrived END AS delay_rate
FROM (SELECT p, {MONTH} AS month_start, count(*) AS flights, count(*) FILTER (WHERE C_cancellation <> 'O') AS cancelled,
        count(ARR_delay_group) AS arrived, count(*) FILTER (WHERE ARR_delay_group >= 1) AS delayed
      FROM then_current GROUP BY 1, 2) m
"""


def aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late aircraft pass their delay on from leg to leg, from the flight where it began."""
    return trends.aircraft_delay_chains(_current(spark, data_dir, ["TAIL_NUM", "ARR_DELAY"]))


AIRCRAFT_DELAY_CHAINS_SQL = f"""
WITH legs AS (
  SELECT *, row_number() OVER day AS leg, coalesce(ARR_delay_group >= 1, false) AS late,
    coalesce(lag(ARR_delay_group) OVER day >= 1 AND lag(Dest) OVER day = Origin, false) AS carried_on
  FROM {CUR} WHERE C_cancellation = 'O' AND TAIL_NUM IS NOT NULL AND CRS_DEP_time IS NOT NULL
  WINDOW day AS (PARTITION BY TAIL_NUM, Flight_date ORDER BY CRS_DEP_time, Origin, Dest, C_airline, Flight_num)),
chained AS (
  SELECT *, sum(CASE WHEN late AND NOT carried_on THEN 1 ELSE 0 END)
    OVER (PARTITION BY TAIL_NUM, Flight_date ORDER BY leg) AS chain FROM legs)
SELECT TAIL_NUM AS tail_num, Flight_date, arg_min(C_airline, leg) AS C_airline, arg_min(Flight_num, leg) AS Flight_num,
  arg_min(Origin, leg) AS Origin, list(Dest ORDER BY leg DESC)[1] AS last_dest, count(*) AS legs,
  list({S.fill(S.LENIENT_INT, 'ARR_DELAY')} ORDER BY leg)[1] AS first_delay,
  list({S.fill(S.LENIENT_INT, 'ARR_DELAY')} ORDER BY leg DESC)[1] AS last_delay
FROM chained WHERE late GROUP BY TAIL_NUM, Flight_date, chain
"""
