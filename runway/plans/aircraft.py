"""Where aircraft stand and which rotations they fly, from the tail numbers of their legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.plans.connections import MINUTES_A_DAY, flown_legs
from runway.plans.current import FLIGHT_KEY
from runway.plans.fact import NOT_CANCELLED


def aircraft_on_ground_daily(current_raw: DataFrame) -> DataFrame:
    """Most aircraft on the ground at once, and those parked all day, per airport and day.

    An aircraft stands at its destination from one leg's arrival to the next
    leg's departure, after its last leg to the end of the latest flight date.
    Stays are cut at midnight. Each day of an airport is then a sweep of its
    own over at most 1,440 minutes, however long aircraft stay.
    """
    end = (F.unix_date(F.max("Flight_date")) + 1) * MINUTES_A_DAY
    last_minute = current_raw.agg(end).scalar()
    legs = flown_legs(current_raw, *FLIGHT_KEY, "Dest", "TAIL_NUM").dropna(subset=["TAIL_NUM", "went_out", "came_in"])
    in_order = Window.partitionBy("TAIL_NUM").orderBy("went_out", *FLIGHT_KEY)
    next_out = F.lead("went_out").over(in_order)
    stays = (legs.select(F.col("Dest").alias("airport"), F.col("came_in").alias("start"), next_out.alias("next"))
             .withColumn("end", F.coalesce("next", last_minute)).where(F.col("end") > F.col("start")))
    day_of = lambda minute: F.floor(minute / MINUTES_A_DAY).cast("int")
    daily = (stays.withColumn("day", F.explode(F.sequence(day_of(F.col("start")), day_of(F.col("end") - 1))))
             .withColumn("opens", F.greatest(F.col("start") - F.col("day") * MINUTES_A_DAY, F.lit(0)))
             .withColumn("closes", F.least(F.col("end") - F.col("day") * MINUTES_A_DAY, F.lit(MINUTES_A_DAY))))
    whole_day = ((F.col("opens") == 0) & (F.col("closes") == MINUTES_A_DAY)).cast("long")
    steps = daily.select("airport", "day", F.inline(F.array(
        F.struct(F.col("opens").alias("minute"), F.lit(1).alias("step"), whole_day.alias("parked")),
        F.struct(F.col("closes").alias("minute"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("parked")))))
    per_minute = steps.groupBy("airport", "day", "minute").agg(
        F.sum("step").alias("step"), F.sum("parked").alias("parked"))
    sweep = Window.partitionBy("airport", "day").orderBy("minute")
    return (per_minute.withColumn("standing", F.sum("step").over(sweep)).groupBy("airport", "day")
            .agg(F.max("standing").alias("peak"), F.sum("parked").alias("parked"))
            .withColumn("day", F.date_from_unix_date("day")))


def repeated_rotations(current_raw: DataFrame, least_days: int = 2) -> DataFrame:
    """Routes of two or more connecting legs that were flown on ``least_days`` aircraft-days or more.

    The legs of an aircraft's day fall into chains, cut wherever a leg leaves
    from another airport than the one before landed at. Every run of legs
    within a chain is a rotation.
    """
    legs = current_raw.where((F.col("C_cancellation") == NOT_CANCELLED)
                             & F.col("TAIL_NUM").isNotNull() & F.col("CRS_DEP_time").isNotNull())
    day = Window.partitionBy("TAIL_NUM", "Flight_date").orderBy(
        "CRS_DEP_time", "Origin", "Dest", "C_airline", "Flight_num")
    starts = (~F.lag("Dest").over(day).eqNullSafe(F.col("Origin"))).cast("int")
    placed = legs.select("TAIL_NUM", "Flight_date", "Origin", "Dest", F.row_number().over(day).alias("leg"),
                         starts.alias("starts"))
    so_far = Window.partitionBy("TAIL_NUM", "Flight_date").orderBy("leg")
    chains = (placed.withColumn("chain", F.sum("starts").over(so_far))
              .groupBy("TAIL_NUM", "Flight_date", "chain")
              .agg(F.sort_array(F.collect_list(F.struct("leg", "Origin", "Dest"))).alias("legs"))
              .where(F.size("legs") > 1))
    stops = F.concat(F.array(F.col("legs")[0]["Origin"]), F.transform("legs", lambda leg: leg["Dest"]))
    last = F.size("stops")
    routes = F.flatten(F.transform(F.sequence(F.lit(1), last - 2), lambda first: F.transform(
        F.sequence(F.lit(3), last - first + 1), lambda length: F.slice("stops", first, length))))
    flown = chains.withColumn("stops", stops).select("TAIL_NUM", "Flight_date", F.explode(routes).alias("route"))
    # An aircraft counts its days first, so a route's aircraft are counted without sending all days again.
    per_aircraft = (flown.distinct().groupBy("route", "TAIL_NUM").agg(F.count(F.lit(1)).alias("days")))
    return (per_aircraft.groupBy("route").agg(F.sum("days").alias("aircraft_days"), F.count(F.lit(1)).alias("aircraft"))
            .where(F.col("aircraft_days") >= least_days)
            .select("route", (F.size("route") - 1).alias("legs"), "aircraft_days", "aircraft"))
