"""What passengers can reach: connections between flights and journeys by timetable.

Times are minutes since 1970-01-01 in the clocks' own local time, as the
landed rows give them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.numbers import lenient_int
from runway.plans.fact import NOT_CANCELLED
from runway.plans.network import busiest_hub, route_edges
from runway.sources.sinks import shared_work_dir, sink_parquet

MINUTES_A_DAY = 1440
# Least and greatest minutes between arrival and departure that make a connection.
CONNECTION_MINUTES = (30, 180)


def _minute(clock: Column) -> Column:
    """Minutes after midnight of an 'hh:mm' clock string."""
    return F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int")


def due_out() -> Column:
    return F.unix_date("Flight_date") * MINUTES_A_DAY + _minute(F.col("CRS_DEP_time"))


def due_in() -> Column:
    """Scheduled arrival; on the next day if its clock is earlier than the departure's."""
    overnight = (F.col("CRS_ARR_time") < F.col("CRS_DEP_time")).cast("int")
    return (F.unix_date("Flight_date") + overnight) * MINUTES_A_DAY + _minute(F.col("CRS_ARR_time"))


def flown_legs(current_raw: DataFrame, *columns: str) -> DataFrame:
    """Flights that were not cancelled with ``due_out``, ``due_in``, ``went_out`` and ``came_in``.

    A time is NULL if a clock or delay it needs is. ``current_raw`` carries
    DEP_DELAY and ARR_DELAY; ``columns`` of it are kept.
    """
    return current_raw.where(F.col("C_cancellation") == NOT_CANCELLED).select(
        *columns, due_out().alias("due_out"), due_in().alias("due_in"),
        (due_out() + lenient_int(F.col("DEP_DELAY"))).alias("went_out"),
        (due_in() + lenient_int(F.col("ARR_DELAY"))).alias("came_in"))


def missed_connections(current_raw: DataFrame) -> DataFrame:
    """Connections per airport and day, and those that delays broke.

    A connection's second flight is due out within a span after the first is
    due in. Spans are cut into slices of the day as long as themselves, so a
    flight meets only those of its carrier and airport in two slices.
    """
    least, most = CONNECTION_MINUTES
    width = most - least + 1
    # Stored, as each leg is read twice: as the first flight and as the second.
    legs = sink_parquet(flown_legs(current_raw, "C_airline", "Origin", "Dest"),
                        shared_work_dir(current_raw.sparkSession, "flown-legs"))
    second = legs.where(F.col("went_out").isNotNull()).select(
        F.col("C_airline").alias("carrier"), F.col("Origin").alias("airport"), F.col("Dest").alias("onward"),
        F.col("due_out").alias("out_due"), F.col("went_out").alias("out_went"),
        F.floor(F.col("due_out") / width).alias("slice"))
    first = legs.where(F.col("came_in").isNotNull()).select(
        F.col("C_airline").alias("carrier"), F.col("Dest").alias("airport"), F.col("Origin").alias("start"),
        "due_in", "came_in", F.explode(F.sequence(
            F.floor((F.col("due_in") + least) / width), F.floor((F.col("due_in") + most) / width))).alias("slice"))
    pairs = first.join(second, ["carrier", "airport", "slice"]).where(
        F.col("out_due").between(F.col("due_in") + least, F.col("due_in") + most) & (F.col("onward") != F.col("start")))
    day = F.date_from_unix_date(F.floor(F.col("due_in") / MINUTES_A_DAY).cast("int"))
    counted = pairs.groupBy("airport", day.alias("connection_date")).agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(F.col("out_went") < F.col("came_in") + least).alias("missed"))
    return counted.withColumn("missed_rate", F.col("missed") / F.col("connections"))


def earliest_arrivals(current: DataFrame, hub: str | None = None, change_minutes: int = 30) -> DataFrame:
    """Earliest landing at every airport by flights of one day from ``hub`` (default: the busiest).

    Round k finds the earliest landing with up to k flights, for all days at
    once: flights are joined with the airports reached sooner in the round
    before. The search ends when a round improves nothing; the number of rounds
    is that of the longest journey worth taking.
    """
    hub = hub or busiest_hub(route_edges(current))
    midnight = F.unix_date("Flight_date") * MINUTES_A_DAY
    flights = current.where((F.col("C_cancellation") == NOT_CANCELLED) & (F.col("Dest") != hub)).select(
        "Flight_date", "Origin", F.col("Dest").alias("airport"), (due_out() - midnight).alias("leaves"),
        (due_in() - midnight).alias("lands")).dropna().checkpoint()
    reached = flights.where(F.col("Origin") == hub).groupBy("Flight_date", "airport").agg(
        F.min("lands").alias("arrival_min")).withColumn("legs", F.lit(1)).checkpoint()
    legs, news = 1, reached
    while not news.isEmpty():
        legs += 1
        at = news.select("Flight_date", F.col("airport").alias("Origin"), F.col("arrival_min").alias("here"))
        further = (flights.join(at, ["Flight_date", "Origin"])
                   .where(F.col("leaves") >= F.col("here") + change_minutes)
                   .select("Flight_date", "airport", F.col("lands").alias("arrival_min"), F.lit(legs).alias("legs")))
        # Equal landings stay with the fewer flights.
        best = F.min(F.struct("arrival_min", "legs")).alias("best")
        reached = (reached.unionByName(further).groupBy("Flight_date", "airport").agg(best)
                   .select("Flight_date", "airport", "best.*").checkpoint())
        news = reached.where(F.col("legs") == legs)
    return reached
