"""Queries over current flights: the merged table and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.plans import airports, dimensions, estimates, merges, reports
from runway.plans.current import CURRENT_COLUMNS, current_flights, merge_flight_batch
from runway.queries import sql_fragments as S
from runway.queries.warehouse import (
    AIRLINE_DIM_SQL,
    CANCEL_DIM_SQL,
    DELAY_GROUP_DIM_SQL,
    DIST_GROUP_DIM_SQL,
    fact_rows,
)
from runway.sources import landed, sinks

# Raw landed columns some reports read from each flight's winning row.
WINNER_RAW_COLUMNS = [
    "TAIL_NUM", "DEP_DELAY", "TAXI_OUT", "ORIGIN_STATE_ABR", "DEST_STATE_ABR",
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_landed_rows(spark, data_dir)


def _current(spark: SparkSession, data_dir: str, raw: bool = False) -> DataFrame:
    return current_flights(_rows(spark, data_dir), WINNER_RAW_COLUMNS if raw else None)


def _airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.airline_dim(spark, landed.read_dictionary_lines(spark, data_dir))


CUR = f"({S.CURRENT_FLIGHTS}) cur"
MONTH = "CAST(date_trunc('month', Flight_date) AS DATE)"


def upsert_flights_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of current flights, one row per flight key, after merging all landed files."""
    state = sinks.shared_work_dir(spark, "current-flights")
    merges.merge_new_files(spark, _rows(spark, data_dir), state, merge_flight_batch)
    return merges.stored_table(spark, state).select(*CURRENT_COLUMNS)


UPSERT_FLIGHTS_LATEST_SQL = f"""
SELECT Flight_date, C_airline, Flight_num, Origin, Dest, CRS_DEP_time, CRS_ARR_time, DEP_time,
  ARR_time, DEP_delay_group, ARR_delay_group, C_cancellation, Distance_group, src_file,
  loaded_at, versions
FROM {CUR}
"""


def monthly_flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, cancellation rate and arrival delay rate per month."""
    return reports.monthly_flight_summary(_current(spark, data_dir))


MONTHLY_FLIGHT_SUMMARY_SQL = f"""
SELECT month_start, flights, cancelled, cancelled / flights AS cancel_rate, arrived, delayed,
  CASE WHEN arrived > 0 THEN delayed / arrived END AS delay_rate
FROM (SELECT {MONTH} AS month_start, count(*) AS flights,
        count(*) FILTER (WHERE C_cancellation <> 'O') AS cancelled,
        count(ARR_delay_group) AS arrived,
        count(*) FILTER (WHERE ARR_delay_group >= 1) AS delayed
      FROM {CUR} GROUP BY 1) m
"""


def cancellation_rate_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate per (month, carrier) with the carrier's name."""
    return reports.cancellation_rate_by_carrier_month(
        _current(spark, data_dir), _airlines(spark, data_dir))


CANCELLATION_RATE_BY_CARRIER_MONTH_SQL = f"""
SELECT month_start, m.C_airline, a.airline_name, flights, cancelled, cancelled / flights AS cancel_rate
FROM (SELECT {MONTH} AS month_start, C_airline, count(*) AS flights,
        count(*) FILTER (WHERE C_cancellation <> 'O') AS cancelled
      FROM {CUR} GROUP BY 1, 2) m
LEFT JOIN (SELECT c_airline, min(airline_name) AS airline_name FROM ({AIRLINE_DIM_SQL}) d
           GROUP BY 1) a ON m.C_airline = a.c_airline
"""


def cancellation_reasons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per (month, reason) with the reason's description and share."""
    reasons = dimensions.cancel_dim(spark, landed.read_dictionary_lines(spark, data_dir))
    return reports.cancellation_reasons_by_month(_current(spark, data_dir), reasons)


CANCELLATION_REASONS_BY_MONTH_SQL = f"""
SELECT month_start, code AS c_cancel, r.cancel_des, cancelled,
  cancelled / sum(cancelled) OVER (PARTITION BY month_start) AS share
FROM (SELECT {MONTH} AS month_start, C_cancellation AS code, count(*) AS cancelled
      FROM {CUR} WHERE C_cancellation <> 'O' GROUP BY 1, 2) m
LEFT JOIN (SELECT c_cancel, min(cancel_des) AS cancel_des FROM ({CANCEL_DIM_SQL}) d
           GROUP BY 1) r ON m.code = r.c_cancel
"""


def arrival_delay_rate_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of arrived flights arriving 15 minutes late or more, per (month, carrier)."""
    return reports.arrival_delay_rate_by_carrier_month(_current(spark, data_dir))


ARRIVAL_DELAY_RATE_BY_CARRIER_MONTH_SQL = f"""
SELECT {MONTH} AS month_start, C_airline, count(*) AS arrived,
  count(*) FILTER (WHERE ARR_delay_group >= 1) AS delayed,
  count(*) FILTER (WHERE ARR_delay_group >= 1) / count(*) AS delay_rate,
  avg(ARR_delay_group) AS avg_arr_group
FROM {CUR} WHERE ARR_delay_group IS NOT NULL GROUP BY 1, 2
"""


def on_time_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time performance per directed route."""
    return reports.on_time_by_route(_current(spark, data_dir))


ON_TIME_BY_ROUTE_SQL = f"""
SELECT Origin, Dest, count(*) AS flights,
  count(*) FILTER (WHERE C_cancellation <> 'O') AS cancelled,
  count(ARR_delay_group) AS arrived,
  count(*) FILTER (WHERE ARR_delay_group <= 0) AS on_time,
  CASE WHEN count(ARR_delay_group) > 0
       THEN count(*) FILTER (WHERE ARR_delay_group <= 0) / count(ARR_delay_group) END
    AS on_time_rate
FROM {CUR} GROUP BY 1, 2
"""


def merge_port_loc_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored airport dimension, with each origin's latest spelling, after merging all landed files."""
    state = sinks.shared_work_dir(spark, "airports")
    merges.merge_new_files(spark, _rows(spark, data_dir), state, airports.merge_port_loc_dim)
    return merges.stored_table(spark, state).select(*airports.AIRPORT_DIM_COLUMNS)


MERGE_PORT_LOC_DIM_SQL = f"""
SELECT origin, {S.STRIP_WS.format("split_part(city, ',', 1)")} AS origin_city_name,
  state AS origin_state_abr, first_seen, last_seen
FROM (SELECT ORIGIN AS origin,
        first(ORIGIN_CITY_NAME ORDER BY loaded_at DESC, src_file DESC, src_line DESC) AS city,
        first(ORIGIN_STATE_ABR ORDER BY loaded_at DESC, src_file DESC, src_line DESC) AS state,
        min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
      FROM ontime_rows GROUP BY 1) a
"""


def delay_by_origin_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay rate per (month, origin state)."""
    dim = airports.merge_port_loc_dim(_rows(spark, data_dir))
    return reports.delay_by_origin_state_month(_current(spark, data_dir), dim)


DELAY_BY_ORIGIN_STATE_MONTH_SQL = f"""
SELECT {MONTH} AS month_start, p.origin_state_abr, count(*) AS departed,
  count(*) FILTER (WHERE DEP_delay_group >= 1) AS dep_delayed,
  count(*) FILTER (WHERE DEP_delay_group >= 1) / count(*) AS dep_delay_rate
FROM {CUR} LEFT JOIN ({MERGE_PORT_LOC_DIM_SQL}) p ON cur.Origin = p.origin
WHERE DEP_delay_group IS NOT NULL GROUP BY 1, 2
"""


def weekly_volume_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly flights indexed to the four January 2020 weeks."""
    return reports.weekly_volume_index(_current(spark, data_dir))


WEEKLY_VOLUME_INDEX_SQL = f"""
SELECT week_start, flights,
  100.0 * flights / (sum(CASE WHEN week_start IN (DATE '2020-01-06', DATE '2020-01-13',
                                                 DATE '2020-01-20', DATE '2020-01-27')
                              THEN flights ELSE 0 END) OVER () / 4.0) AS volume_index
FROM (SELECT CAST(date_trunc('week', Flight_date) AS DATE) AS week_start, count(*) AS flights
      FROM {CUR} GROUP BY 1) w
"""


def daily_flights_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and operated flights per (date, carrier)."""
    return reports.daily_flights_by_carrier(_current(spark, data_dir))


DAILY_FLIGHTS_BY_CARRIER_SQL = f"""
SELECT Flight_date, C_airline, count(*) AS scheduled,
  count(*) FILTER (WHERE C_cancellation = 'O') AS operated
FROM {CUR} GROUP BY 1, 2
"""


def rolling_7day_departures_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures per origin with a trailing seven-day total."""
    return reports.rolling_7day_departures_by_airport(_current(spark, data_dir))


ROLLING_7DAY_DEPARTURES_BY_AIRPORT_SQL = f"""
SELECT Origin, Flight_date, departures,
  CAST(sum(departures) OVER (PARTITION BY Origin ORDER BY Flight_date
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS departures_7d
FROM (SELECT Origin, Flight_date, count(*) AS departures FROM {CUR} GROUP BY 1, 2) d
"""


def top_routes_by_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest directed routes."""
    return reports.top_routes_by_flights(_current(spark, data_dir))


TOP_ROUTES_BY_FLIGHTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY flights DESC, Origin, Dest) AS INTEGER) AS rank,
    Origin, Dest, flights
  FROM (SELECT Origin, Dest, count(*) AS flights FROM {CUR} GROUP BY 1, 2) r) t
WHERE rank <= 10
"""


def worst_origins_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten origins with the highest departure delay rate (at least 100 departures)."""
    return reports.worst_origins_by_delay(_current(spark, data_dir))


WORST_ORIGINS_BY_DELAY_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY dep_delay_rate DESC, departed DESC, Origin)
              AS INTEGER) AS rank, Origin, departed, dep_delayed, dep_delay_rate
  FROM (SELECT Origin, count(*) AS departed,
          count(*) FILTER (WHERE DEP_delay_group >= 1) AS dep_delayed,
          count(*) FILTER (WHERE DEP_delay_group >= 1) / count(*) AS dep_delay_rate
        FROM {CUR} WHERE DEP_delay_group IS NOT NULL GROUP BY 1
        HAVING count(*) >= 100) o) t
WHERE rank <= 10
"""


def airport_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each origin's share of all departures and its traffic rank."""
    return reports.airport_traffic_share(_current(spark, data_dir))


AIRPORT_TRAFFIC_SHARE_SQL = f"""
SELECT Origin, departures, departures / sum(departures) OVER () AS share,
  CAST(rank() OVER (ORDER BY departures DESC) AS INTEGER) AS traffic_rank
FROM (SELECT Origin, count(*) AS departures FROM {CUR} GROUP BY 1) o
"""


def delay_group_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per delay group, departure and arrival side by side."""
    return reports.delay_group_histogram(fact_rows(spark, data_dir),
                                         dimensions.delay_group_dim(spark))


DELAY_GROUP_HISTOGRAM_SQL = f"""
SELECT g AS delay_group, d.delay_time_range_in_min AS label,
  CAST(sum(dep) AS BIGINT) AS dep_rows, CAST(sum(arr) AS BIGINT) AS arr_rows
FROM (SELECT CAST(DEP_delay_group AS BIGINT) AS g, 1 AS dep, 0 AS arr FROM ({S.FACT_ROWS}) f
      UNION ALL
      SELECT CAST(ARR_delay_group AS BIGINT), 0, 1 FROM ({S.FACT_ROWS}) f) x
LEFT JOIN ({DELAY_GROUP_DIM_SQL}) d ON x.g = d.delay_group
WHERE g IS NOT NULL GROUP BY 1, 2
"""


def distance_group_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per distance group, missing distances included."""
    return reports.distance_group_histogram(fact_rows(spark, data_dir),
                                            dimensions.dist_group_dim(spark))


DISTANCE_GROUP_HISTOGRAM_SQL = f"""
SELECT f.Distance_group, d.distance_range_in_miles, count(*) AS fact_rows
FROM ({S.FACT_ROWS}) f LEFT JOIN ({DIST_GROUP_DIM_SQL}) d ON f.Distance_group = d.distance_group
GROUP BY 1, 2
"""


def carrier_market_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of the month's flights, with its name."""
    return reports.carrier_market_share_monthly(_current(spark, data_dir),
                                                _airlines(spark, data_dir))


CARRIER_MARKET_SHARE_MONTHLY_SQL = f"""
SELECT month_start, m.C_airline, a.airline_name, flights,
  flights / sum(flights) OVER (PARTITION BY month_start) AS share
FROM (SELECT {MONTH} AS month_start, C_airline, count(*) AS flights FROM {CUR} GROUP BY 1, 2) m
LEFT JOIN (SELECT c_airline, min(airline_name) AS airline_name FROM ({AIRLINE_DIM_SQL}) d
           GROUP BY 1) a ON m.C_airline = a.c_airline
"""


def delay_cause_minutes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay minutes per cause, per (month, carrier)."""
    return reports.delay_cause_minutes_by_carrier(_current(spark, data_dir, raw=True))


def _cause(c: str) -> str:
    return S.fill(S.LENIENT_INT, c)


DELAY_CAUSE_MINUTES_BY_CARRIER_SQL = f"""
SELECT {MONTH} AS month_start, C_airline,
  CAST(coalesce(sum({_cause('CARRIER_DELAY')}), 0) AS BIGINT) AS carrier_min,
  CAST(coalesce(sum({_cause('WEATHER_DELAY')}), 0) AS BIGINT) AS weather_min,
  CAST(coalesce(sum({_cause('NAS_DELAY')}), 0) AS BIGINT) AS nas_min,
  CAST(coalesce(sum({_cause('SECURITY_DELAY')}), 0) AS BIGINT) AS security_min,
  CAST(coalesce(sum({_cause('LATE_AIRCRAFT_DELAY')}), 0) AS BIGINT) AS late_aircraft_min,
  count(*) FILTER (WHERE {_cause('CARRIER_DELAY')} IS NOT NULL
                      OR {_cause('WEATHER_DELAY')} IS NOT NULL
                      OR {_cause('NAS_DELAY')} IS NOT NULL
                      OR {_cause('SECURITY_DELAY')} IS NOT NULL
                      OR {_cause('LATE_AIRCRAFT_DELAY')} IS NOT NULL) AS flights_with_cause
FROM {CUR} GROUP BY 1, 2
"""


def departure_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and departure delay rate by scheduled departure hour."""
    return reports.departure_hour_profile(_current(spark, data_dir))


DEPARTURE_HOUR_PROFILE_SQL = f"""
SELECT CAST(substr(CRS_DEP_time, 1, 2) AS INTEGER) AS hour, count(*) AS flights,
  count(DEP_delay_group) AS departed,
  count(*) FILTER (WHERE DEP_delay_group >= 1) AS dep_delayed,
  CASE WHEN count(DEP_delay_group) > 0
       THEN count(*) FILTER (WHERE DEP_delay_group >= 1) / count(DEP_delay_group) END
    AS dep_delay_rate
FROM {CUR} WHERE CRS_DEP_time IS NOT NULL GROUP BY 1
"""


def taxi_out_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and maximum taxi-out minutes per origin."""
    return reports.taxi_out_by_airport(_current(spark, data_dir, raw=True))


TAXI_OUT_BY_AIRPORT_SQL = f"""
SELECT Origin, count(*) AS taxied, avg(t) AS avg_taxi_out, max(t) AS max_taxi_out
FROM (SELECT Origin, {_cause('TAXI_OUT')} AS t FROM {CUR}) x
WHERE t IS NOT NULL GROUP BY 1
"""


def tail_daily_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs per (tail, day) and broken connections between consecutive legs."""
    return reports.tail_daily_legs(_current(spark, data_dir, raw=True))


TAIL_DAILY_LEGS_SQL = f"""
SELECT TAIL_NUM AS tail_num, Flight_date, count(*) AS legs, min(CRS_DEP_time) AS first_dep,
  max(CRS_DEP_time) AS last_dep,
  count(*) FILTER (WHERE prev_dest IS NOT NULL AND prev_dest <> Origin) AS broken_links
FROM (SELECT *, lag(Dest) OVER (PARTITION BY TAIL_NUM, Flight_date
                                ORDER BY CRS_DEP_time, Origin, Dest, C_airline, Flight_num)
        AS prev_dest
      FROM {CUR}
      WHERE C_cancellation = 'O' AND TAIL_NUM IS NOT NULL AND CRS_DEP_time IS NOT NULL) l
GROUP BY 1, 2
"""


def state_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights between origin and destination states."""
    return reports.state_pair_matrix(_current(spark, data_dir, raw=True))


STATE_PAIR_MATRIX_SQL = f"""
SELECT origin_state_abr, dest_state_abr, flights,
  flights / sum(flights) OVER (PARTITION BY origin_state_abr) AS share_of_origin
FROM (SELECT ORIGIN_STATE_ABR AS origin_state_abr, DEST_STATE_ABR AS dest_state_abr,
        count(*) AS flights FROM {CUR} GROUP BY 1, 2) p
"""


def delay_rollup_carrier_origin_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and delayed arrivals by month, carrier and origin, with subtotals."""
    return reports.delay_rollup_carrier_origin_month(_current(spark, data_dir))


DELAY_ROLLUP_CARRIER_ORIGIN_MONTH_SQL = f"""
SELECT CASE GROUPING(month_start, C_airline, Origin)
         WHEN 0 THEN 'month_carrier_origin' WHEN 1 THEN 'month_carrier'
         WHEN 3 THEN 'month' ELSE 'total' END AS level,
  month_start, C_airline, Origin, count(*) AS flights, count(ARR_delay_group) AS arrived,
  count(*) FILTER (WHERE ARR_delay_group >= 1) AS delayed
FROM (SELECT *, {MONTH} AS month_start FROM {CUR}) x
GROUP BY ROLLUP (month_start, C_airline, Origin)
"""


def approx_distinct_tails_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tail numbers per carrier (1% relative standard error)."""
    return estimates.approx_distinct_tails_by_carrier(_current(spark, data_dir, raw=True))


def approx_delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate departure delay percentiles per carrier."""
    return estimates.approx_delay_quantiles_by_carrier(_current(spark, data_dir, raw=True))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least one percent of flights."""
    return estimates.approx_top_routes(_current(spark, data_dir))


APPROX_TOP_ROUTES_SQL = f"""
SELECT Origin, Dest, flights FROM (
  SELECT Origin, Dest, count(*) AS flights, sum(count(*)) OVER () AS total
  FROM {CUR} GROUP BY 1, 2) r
WHERE flights >= 0.01 * total
"""


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of flights within every carrier, by a seeded key hash."""
    return estimates.stratified_flight_sample(_current(spark, data_dir))
