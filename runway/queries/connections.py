"""Queries on connections, journeys by timetable, and the aircraft that fly them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.plans import aircraft, connections, shifts, trends
from runway.plans.current import current_flights
from runway.queries import sql_fragments as S
from runway.queries.flights import CUR, MONTH
from runway.sources import landed


def _current(spark: SparkSession, data_dir: str, raw: list[str] | None = None) -> DataFrame:
    return current_flights(landed.read_landed_rows(spark, data_dir), raw)


def _minutes(clock: str) -> str:
    return f"(CAST(substr({clock}, 1, 2) AS INTEGER) * 60 + CAST(substr({clock}, 4, 2) AS INTEGER))"


# Flown flights with their times in minutes since 1970.
_TIMED = f"""
SELECT *, due_out + {S.fill(S.LENIENT_INT, 'DEP_DELAY')} AS went_out, due_in + {S.fill(S.LENIENT_INT, 'ARR_DELAY')} AS came_in
FROM (SELECT *, (Flight_date - DATE '1970-01-01') * 1440 + {_minutes('CRS_DEP_time')} AS due_out,
        (Flight_date - DATE '1970-01-01' + CAST(CRS_ARR_time < CRS_DEP_time AS INTEGER)) * 1440
          + {_minutes('CRS_ARR_time')} AS due_in
      FROM {CUR} WHERE C_cancellation = 'O') t
"""


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many connections of each airport and day were broken by delays."""
    return connections.missed_connections(_current(spark, data_dir, ["DEP_DELAY", "ARR_DELAY"]))


MISSED_CONNECTIONS_SQL = f"""
WITH timed AS ({_TIMED})
SELECT *, missed / connections AS missed_rate
FROM (SELECT a.Dest AS airport, DATE '1970-01-01' + CAST(floor(a.due_in / 1440) AS INTEGER) AS connection_date,
        count(*) AS connections, count(*) FILTER (WHERE b.went_out < a.came_in + 30) AS missed
      FROM timed a JOIN timed b ON a.C_airline = b.C_airline AND a.Dest = b.Origin AND b.Dest <> a.Origin
        AND b.due_out BETWEEN a.due_in + 30 AND a.due_in + 180
      WHERE a.came_in IS NOT NULL AND b.went_out IS NOT NULL GROUP BY 1, 2) c
"""


def earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon every airport could be reached from the busiest hub, day by day."""
    return connections.earliest_arrivals(_current(spark, data_dir))


EARLIEST_ARRIVALS_FROM_HUB_SQL = f"""
WITH RECURSIVE hub AS (SELECT Origin AS code FROM {CUR} GROUP BY 1 ORDER BY count(*) DESC, Origin LIMIT 1),
flights AS (
  SELECT Flight_date, Origin, Dest, due_out - (Flight_date - DATE '1970-01-01') * 1440 AS leaves,
    due_in - (Flight_date - DATE '1970-01-01') * 1440 AS lands
  FROM ({_TIMED}) t WHERE due_out IS NOT NULL AND due_in IS NOT NULL),
journeys AS (
  SELECT Flight_date, Dest AS airport, lands, 1 AS legs FROM flights WHERE Origin = (SELECT code FROM hub)
  UNION
  SELECT f.Flight_date, f.Dest, f.lands, j.legs + 1 FROM journeys j JOIN flights f
    ON f.Flight_date = j.Flight_date AND f.Origin = j.airport AND f.leaves >= j.lands + 30)
SELECT Flight_date, airport, CAST(min(lands) AS INTEGER) AS arrival_min, CAST(arg_min(legs, (lands, legs)) AS INTEGER) AS legs
FROM journeys WHERE airport <> (SELECT code FROM hub) GROUP BY 1, 2
"""


def aircraft_on_ground_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where fleets were parked: aircraft on the ground of each airport, day by day."""
    return aircraft.aircraft_on_ground_daily(_current(spark, data_dir, ["TAIL_NUM", "DEP_DELAY", "ARR_DELAY"]))


AIRCRAFT_ON_GROUND_DAILY_SQL = f"""
WITH final AS (SELECT (max(Flight_date) + 1 - DATE '1970-01-01') * 1440 AS minute FROM {CUR}),
stays AS (
  SELECT Dest AS airport, came_in AS opens, coalesce(lead(went_out) OVER (
      PARTITION BY TAIL_NUM ORDER BY went_out, Flight_date, C_airline, Flight_num, Origin), minute) AS closes
  FROM ({_TIMED}) t, final WHERE TAIL_NUM IS NOT NULL AND went_out IS NOT NULL AND came_in IS NOT NULL),
days AS (
  SELECT *, unnest(range(CAST(floor(opens / 1440) AS BIGINT), CAST(floor((closes - 1) / 1440) AS BIGINT) + 1)) AS day
  FROM stays WHERE closes > opens),
-- The most stays are in progress at the minute in which one of them begins or the day does.
moments AS (SELECT DISTINCT airport, day, greatest(opens, day * 1440) AS minute FROM days)
SELECT airport, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, max(standing) AS peak, max(parked) AS parked
FROM (SELECT m.airport, m.day, m.minute, count(*) AS standing,
        (SELECT count(*) FROM days p WHERE p.airport = m.airport AND p.day = m.day
           AND p.opens <= p.day * 1440 AND p.closes >= (p.day + 1) * 1440) AS parked
      FROM moments m JOIN days d ON d.airport = m.airport AND d.day = m.day AND d.opens <= m.minute AND d.closes > m.minute
      GROUP BY ALL) s
GROUP BY 1, 2
"""


def repeated_aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of connecting legs that aircraft fly again and again."""
    return aircraft.repeated_rotations(_current(spark, data_dir, ["TAIL_NUM"]))


REPEATED_AIRCRAFT_ROTATIONS_SQL = f"""
WITH RECURSIVE legs AS (
  SELECT TAIL_NUM, Flight_date, Origin, Dest, row_number() OVER (
    PARTITION BY TAIL_NUM, Flight_date ORDER BY CRS_DEP_time, Origin, Dest, C_airline, Flight_num) AS leg
  FROM {CUR} WHERE C_cancellation = 'O' AND TAIL_NUM IS NOT NULL AND CRS_DEP_time IS NOT NULL),
runs AS (
  SELECT TAIL_NUM, Flight_date, leg, Dest, [Origin, Dest] AS route FROM legs
  UNION ALL
  SELECT l.TAIL_NUM, l.Flight_date, l.leg, l.Dest, list_append(r.route, l.Dest) FROM runs r JOIN legs l
    ON l.TAIL_NUM = r.TAIL_NUM AND l.Flight_date = r.Flight_date AND l.leg = r.leg + 1 AND l.Origin = r.Dest)
SELECT route, CAST(len(route) - 1 AS INTEGER) AS legs, count(DISTINCT (TAIL_NUM, Flight_date)) AS aircraft_days,
  count(DISTINCT TAIL_NUM) AS aircraft
FROM runs WHERE len(route) > 2 GROUP BY 1 HAVING count(DISTINCT (TAIL_NUM, Flight_date)) > 1
"""


def carrier_delays_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether carriers are later than others at the same airports, months and hours."""
    return trends.carrier_delays_like_for_like(_current(spark, data_dir))


CARRIER_DELAYS_LIKE_FOR_LIKE_SQL = f"""
SELECT C_airline, count(*) AS arrived, count(*) FILTER (WHERE late) AS delayed, sum(share) AS expected,
  CASE WHEN sum(share) <> 0 THEN count(*) FILTER (WHERE late) / sum(share) END AS ratio
FROM (SELECT C_airline, late, avg(CAST(late AS INTEGER)) OVER (PARTITION BY Origin, {MONTH}, substr(CRS_DEP_time, 1, 2)) AS share
      FROM (SELECT *, ARR_delay_group >= 1 AS late FROM {CUR}
            WHERE ARR_delay_group IS NOT NULL AND CRS_DEP_time IS NOT NULL) a) f
GROUP BY 1
"""


def cancellation_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which each carrier's cancellation rate moved to a new level."""
    return shifts.cancellation_rate_shifts(_current(spark, data_dir))
