"""Reports over current flights and the fact table.

Every report takes DataFrames and returns a DataFrame. Aggregations are
plain ``groupBy``s, computed map-side before the shuffle, so a hub airport or
a dominant carrier costs no more than any other key. Window functions run
only over already-aggregated tables (per month, per route, per airport), and
the only window without a partition runs over a table whose size is bounded
by the calendar or the number of airports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.functions.clocks import clock_hour
from runway.functions.dates import month_start, week_start
from runway.functions.numbers import lenient_int
from runway.plans.fact import NOT_CANCELLED


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, True))


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def cancelled() -> Column:
    return F.col("C_cancellation") != NOT_CANCELLED


def arrived() -> Column:
    return F.col("ARR_delay_group").isNotNull()


def arr_delayed() -> Column:
    return F.col("ARR_delay_group") >= 1


def departed() -> Column:
    return F.col("DEP_delay_group").isNotNull()


def dep_delayed() -> Column:
    return F.col("DEP_delay_group") >= 1


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", month_start(F.col("Flight_date")))


def first_name_per_code(dim: DataFrame, code: str, name: str) -> DataFrame:
    """One row per code (as ``_code``) with its smallest name, so lookups never fan out."""
    return dim.groupBy(F.col(code).alias("_code")).agg(F.min(name).alias(name))


def monthly_flight_summary(current: DataFrame) -> DataFrame:
    """Flights, cancellations and arrival delays per calendar month."""
    return (with_month(current).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(cancelled()).alias("cancelled"),
        _count_if(arrived()).alias("arrived"),
        _count_if(arr_delayed()).alias("delayed"))
        .select("month_start", "flights", "cancelled",
                (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
                "arrived", "delayed", _ratio("delayed", "arrived").alias("delay_rate")))


def cancellation_rate_by_carrier_month(current: DataFrame, airlines: DataFrame) -> DataFrame:
    """Cancellation rate per (month, carrier), with the carrier's dictionary name."""
    names = first_name_per_code(airlines, "c_airline", "airline_name")
    counts = with_month(current).groupBy("month_start", "C_airline").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(cancelled()).alias("cancelled"))
    return (counts.join(names, counts.C_airline == names._code, "left")
            .select("month_start", "C_airline", "airline_name", "flights", "cancelled",
                    (F.col("cancelled") / F.col("flights")).alias("cancel_rate")))


def cancellation_reasons_by_month(current: DataFrame, reasons: DataFrame) -> DataFrame:
    """Cancelled flights per (month, reason code) and the code's share of the month."""
    names = first_name_per_code(reasons, "c_cancel", "cancel_des")
    counts = (with_month(current).where(cancelled())
              .groupBy("month_start", F.col("C_cancellation").alias("code"))
              .agg(F.count(F.lit(1)).alias("cancelled")))
    month = Window.partitionBy("month_start")
    return (counts.join(names, counts.code == names._code, "left")
            .select("month_start", F.col("code").alias("c_cancel"), "cancel_des", "cancelled",
                    (F.col("cancelled") / F.sum("cancelled").over(month)).alias("share")))


def arrival_delay_rate_by_carrier_month(current: DataFrame) -> DataFrame:
    """Share of arrived flights 15 minutes late or more, per (month, carrier)."""
    return (with_month(current).where(arrived()).groupBy("month_start", "C_airline").agg(
        F.count(F.lit(1)).alias("arrived"), _count_if(arr_delayed()).alias("delayed"),
        F.avg("ARR_delay_group").alias("avg_arr_group"))
        .select("month_start", "C_airline", "arrived", "delayed",
                (F.col("delayed") / F.col("arrived")).alias("delay_rate"), "avg_arr_group"))


def on_time_by_route(current: DataFrame) -> DataFrame:
    """On-time performance per directed (origin, destination) route."""
    return (current.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(cancelled()).alias("cancelled"),
        _count_if(arrived()).alias("arrived"),
        _count_if(F.col("ARR_delay_group") <= 0).alias("on_time"))
        .withColumn("on_time_rate", _ratio("on_time", "arrived")))


def delay_by_origin_state_month(current: DataFrame, airports: DataFrame) -> DataFrame:
    """Departure delay rate per (month, origin state), states from the airport dimension."""
    states = airports.select(F.col("origin").alias("_origin"), "origin_state_abr")
    flights = with_month(current).where(departed())
    joined = flights.join(states, flights.Origin == states._origin, "left")
    return (joined.groupBy("month_start", "origin_state_abr").agg(
        F.count(F.lit(1)).alias("departed"), _count_if(dep_delayed()).alias("dep_delayed"))
        .withColumn("dep_delay_rate", F.col("dep_delayed") / F.col("departed")))


# Weeks whose mean volume is the 100 of the weekly index: the four full
# weeks of January 2020 (Mondays).
BASELINE_WEEKS = ["2020-01-06", "2020-01-13", "2020-01-20", "2020-01-27"]


def weekly_volume_index(current: DataFrame, baseline_weeks: list[str] = BASELINE_WEEKS
                        ) -> DataFrame:
    """Weekly flights indexed to the mean of the baseline weeks (missing weeks count 0)."""
    weekly = (current.groupBy(week_start(F.col("Flight_date")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("flights")))
    in_base = F.col("week_start").isin([F.lit(w).cast("date") for w in baseline_weeks])
    base = F.sum(F.when(in_base, F.col("flights")).otherwise(0)).over(Window.partitionBy()) \
        / F.lit(len(baseline_weeks))
    return weekly.select("week_start", "flights",
                         F.when(base > 0, 100.0 * F.col("flights") / base).alias("volume_index"))


def daily_flights_by_carrier(current: DataFrame) -> DataFrame:
    """Scheduled and operated flights per (date, carrier)."""
    return current.groupBy("Flight_date", "C_airline").agg(
        F.count(F.lit(1)).alias("scheduled"),
        _count_if(F.col("C_cancellation") == NOT_CANCELLED).alias("operated"))


def rolling_7day_departures_by_airport(current: DataFrame) -> DataFrame:
    """Daily departures per origin with a trailing seven-calendar-day total."""
    daily = current.groupBy("Origin", "Flight_date").agg(F.count(F.lit(1)).alias("departures"))
    trailing = (Window.partitionBy("Origin").orderBy(F.unix_date(F.col("Flight_date")))
                .rangeBetween(-6, 0))
    return daily.withColumn("departures_7d", F.sum("departures").over(trailing))


def top_routes_by_flights(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed routes; ties by origin, then destination."""
    routes = current.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("flights"))
    top = routes.orderBy(F.desc("flights"), "Origin", "Dest").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("flights"), "Origin", "Dest"))
    return top.select(rank.alias("rank"), "Origin", "Dest", "flights")


def worst_origins_by_delay(current: DataFrame, k: int = 10, min_departed: int = 100
                           ) -> DataFrame:
    """The ``k`` origins with the highest departure delay rate among busy enough ones."""
    per_origin = (current.where(departed()).groupBy("Origin").agg(
        F.count(F.lit(1)).alias("departed"), _count_if(dep_delayed()).alias("dep_delayed"))
        .where(F.col("departed") >= min_departed)
        .withColumn("dep_delay_rate", F.col("dep_delayed") / F.col("departed")))
    order = [F.desc("dep_delay_rate"), F.desc("departed"), F.asc("Origin")]
    top = per_origin.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "Origin", "departed", "dep_delayed", "dep_delay_rate")


def airport_traffic_share(current: DataFrame) -> DataFrame:
    """Each origin's departures, share of all departures and traffic rank."""
    per_origin = current.groupBy("Origin").agg(F.count(F.lit(1)).alias("departures"))
    everything = Window.partitionBy()
    return per_origin.select(
        "Origin", "departures",
        (F.col("departures") / F.sum("departures").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.desc("departures"))).alias("traffic_rank"))


def delay_group_histogram(fact_rows: DataFrame, delay_dim: DataFrame) -> DataFrame:
    """Fact rows per departure and arrival delay group, with the group's label."""
    both = fact_rows.select(F.explode(F.array(
        F.struct(F.col("DEP_delay_group").cast("bigint").alias("g"), F.lit(1).alias("dep"),
                 F.lit(0).alias("arr")),
        F.struct(F.col("ARR_delay_group").cast("bigint").alias("g"), F.lit(0).alias("dep"),
                 F.lit(1).alias("arr")))).alias("e")).select("e.*")
    counts = both.where(F.col("g").isNotNull()).groupBy("g").agg(
        F.sum("dep").cast("bigint").alias("dep_rows"), F.sum("arr").cast("bigint").alias("arr_rows"))
    # The delay dimension is generated with a fixed 189 rows: safe to broadcast.
    labels = F.broadcast(delay_dim.select(F.col("delay_group"),
                                          F.col("delay_time_range_in_min").alias("label")))
    return (counts.join(labels, counts.g == labels.delay_group, "left")
            .select(F.col("g").alias("delay_group"), "label", "dep_rows", "arr_rows"))


def distance_group_histogram(fact_rows: DataFrame, dist_dim: DataFrame) -> DataFrame:
    """Fact rows per distance group (NULL included), with the band label."""
    counts = fact_rows.groupBy("Distance_group").agg(F.count(F.lit(1)).alias("fact_rows"))
    # The distance dimension is generated with a fixed 26 rows: safe to broadcast.
    bands = F.broadcast(dist_dim.select(F.col("distance_group").alias("_band"),
                                        "distance_range_in_miles"))
    return (counts.join(bands, counts.Distance_group == bands._band, "left")
            .select("Distance_group", "distance_range_in_miles", "fact_rows"))


def carrier_market_share_monthly(current: DataFrame, airlines: DataFrame) -> DataFrame:
    """Each carrier's share of the month's flights, with its dictionary name."""
    names = first_name_per_code(airlines, "c_airline", "airline_name")
    counts = with_month(current).groupBy("month_start", "C_airline").agg(
        F.count(F.lit(1)).alias("flights"))
    month = Window.partitionBy("month_start")
    return (counts.join(names, counts.C_airline == names._code, "left")
            .select("month_start", "C_airline", "airline_name", "flights",
                    (F.col("flights") / F.sum("flights").over(month)).alias("share")))


# Delay-cause fields of the landed rows and the report columns they sum into.
CAUSE_COLUMNS = {
    "CARRIER_DELAY": "carrier_min",
    "WEATHER_DELAY": "weather_min",
    "NAS_DELAY": "nas_min",
    "SECURITY_DELAY": "security_min",
    "LATE_AIRCRAFT_DELAY": "late_aircraft_min",
}


def delay_cause_minutes_by_carrier(current_raw: DataFrame) -> DataFrame:
    """Minutes of arrival delay per cause, per (month, carrier)."""
    mins = {out: lenient_int(F.col(raw)) for raw, out in CAUSE_COLUMNS.items()}
    any_cause = F.lit(False)
    for m in mins.values():
        any_cause = any_cause | m.isNotNull()
    return with_month(current_raw).groupBy("month_start", "C_airline").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(out) for out, m in mins.items()],
        _count_if(any_cause).alias("flights_with_cause"))


def departure_hour_profile(current: DataFrame) -> DataFrame:
    """Flights and departure delay rate by scheduled departure hour."""
    return (current.where(F.col("CRS_DEP_time").isNotNull())
            .groupBy(clock_hour(F.col("CRS_DEP_time")).alias("hour")).agg(
                F.count(F.lit(1)).alias("flights"), _count_if(departed()).alias("departed"),
                _count_if(dep_delayed()).alias("dep_delayed"))
            .withColumn("dep_delay_rate", _ratio("dep_delayed", "departed")))


def taxi_out_by_airport(current_raw: DataFrame) -> DataFrame:
    """Average and maximum taxi-out minutes per origin."""
    taxi = lenient_int(F.col("TAXI_OUT"))
    return (current_raw.select("Origin", taxi.alias("taxi")).where(F.col("taxi").isNotNull())
            .groupBy("Origin").agg(F.count(F.lit(1)).alias("taxied"),
                                   F.avg("taxi").alias("avg_taxi_out"),
                                   F.max("taxi").alias("max_taxi_out")))


def tail_daily_legs(current_raw: DataFrame) -> DataFrame:
    """Legs per (tail, day) and how many consecutive legs fail to connect.

    Legs are ordered inside each (tail, day) with a window; a day of one
    aircraft holds a handful of legs, so the window partitions stay small.
    """
    legs = current_raw.where((F.col("C_cancellation") == NOT_CANCELLED)
                             & F.col("TAIL_NUM").isNotNull() & F.col("CRS_DEP_time").isNotNull())
    day = Window.partitionBy("TAIL_NUM", "Flight_date").orderBy(
        "CRS_DEP_time", "Origin", "Dest", "C_airline", "Flight_num")
    linked = legs.withColumn("_prev_dest", F.lag("Dest").over(day))
    broken = F.col("_prev_dest").isNotNull() & (F.col("_prev_dest") != F.col("Origin"))
    return linked.groupBy(F.col("TAIL_NUM").alias("tail_num"), "Flight_date").agg(
        F.count(F.lit(1)).alias("legs"), F.min("CRS_DEP_time").alias("first_dep"),
        F.max("CRS_DEP_time").alias("last_dep"), _count_if(broken).alias("broken_links"))


def state_pair_matrix(current_raw: DataFrame) -> DataFrame:
    """Flights between origin and destination states, with the origin state's share."""
    pairs = current_raw.groupBy(F.col("ORIGIN_STATE_ABR").alias("origin_state_abr"),
                                F.col("DEST_STATE_ABR").alias("dest_state_abr")).agg(
        F.count(F.lit(1)).alias("flights"))
    origin = Window.partitionBy("origin_state_abr")
    return pairs.withColumn("share_of_origin", F.col("flights") / F.sum("flights").over(origin))


# Names of the levels of the month / carrier / origin roll-up, by grouping id.
ROLLUP_LEVELS = {0: "month_carrier_origin", 1: "month_carrier", 3: "month", 7: "total"}


def delay_rollup_carrier_origin_month(current: DataFrame) -> DataFrame:
    """Flights and delayed arrivals by month, carrier and origin with subtotals."""
    rolled = with_month(current).rollup("month_start", "C_airline", "Origin").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(arrived()).alias("arrived"),
        _count_if(arr_delayed()).alias("delayed"), F.grouping_id().alias("_gid"))
    level = None
    for gid, name in ROLLUP_LEVELS.items():
        level = (F.when(F.col("_gid") == gid, name) if level is None
                 else level.when(F.col("_gid") == gid, name))
    return rolled.select(level.alias("level"), "month_start", "C_airline", "Origin",
                         "flights", "arrived", "delayed")
