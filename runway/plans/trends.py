"""How routes, delays and published figures changed over time.

Flights are aggregated first; what runs over time afterwards are small tables
with one row per route, carrier or calendar month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.functions.clocks import clock_hour
from runway.functions.dates import month_start, week_start
from runway.functions.numbers import lenient_int
from runway.operators.latest import latest_per_key
from runway.plans import reports
from runway.plans.current import FLIGHT_KEY, keyed_versions
from runway.plans.fact import NOT_CANCELLED


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


def route_on_time_trend(current: DataFrame) -> DataFrame:
    """Flights and on-time rate of every directed route, week by week."""
    weekly = current.groupBy("Origin", "Dest", week_start(F.col("Flight_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("flights"), F.count("ARR_delay_group").alias("arrived"),
        F.count_if(F.col("ARR_delay_group") <= 0).alias("on_time"))
    return weekly.withColumn("on_time_rate", _ratio(F.col("on_time"), F.col("arrived")))


def carrier_delay_cause_share(current_raw: DataFrame) -> DataFrame:
    """Each cause's share of a carrier's monthly delay minutes, one row per cause."""
    minutes = list(reports.CAUSE_COLUMNS.values())
    total = sum((F.col(c) for c in minutes[1:]), F.col(minutes[0]))
    causes = F.array(*[F.struct(F.lit(c.removesuffix("_min")).alias("cause"), F.col(c).alias("minutes"),
                                _ratio(F.col(c), total).alias("share")) for c in minutes])
    return reports.delay_cause_minutes_by_carrier(current_raw).select("month_start", "C_airline", F.inline(causes))


def carrier_route_changes(current: DataFrame) -> DataFrame:
    """Routes each carrier opened, resumed, kept and dropped, for every month and carrier."""
    flown = (current.where(F.col("C_cancellation") == NOT_CANCELLED)
             .select("C_airline", "Origin", "Dest", month_start(F.col("Flight_date")).alias("month")).distinct())
    by_month = Window.partitionBy("C_airline", "Origin", "Dest").orderBy("month")
    before, after = F.lag("month").over(by_month), F.lead("month").over(by_month)
    next_month = F.add_months("month", 1)
    routes = flown.select(
        "C_airline", "month", next_month.alias("next_month"),
        F.coalesce(before == F.add_months("month", -1), F.lit(False)).alias("kept"), before.isNull().alias("opened"),
        (~F.coalesce(after == next_month, F.lit(False))).alias("dropped"))

    def counts(month: Column, **ones: Column) -> Column:
        names = ["routes", "kept", "resumed", "opened", "dropped"]
        return F.struct(month.alias("month_start"), *[
            ones.get(n, F.lit(False)).cast("bigint").alias(n) for n in names])

    here = counts(F.col("month"), routes=F.lit(True), kept=F.col("kept"), opened=F.col("opened"),
                  resumed=~F.col("kept") & ~F.col("opened"))
    changes = routes.select("C_airline", F.inline(F.array(here, counts(F.col("next_month"), dropped=F.col("dropped")))))
    first, last = flown.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    idle = flown.select("C_airline").distinct().select("C_airline", F.inline(F.transform(months, lambda m: counts(m))))
    return (changes.where(F.col("month_start") <= F.lit(last)).unionByName(idle).groupBy("C_airline", "month_start")
            .agg(*[F.sum(n).alias(n) for n in ["routes", "kept", "resumed", "opened", "dropped"]]))


def monthly_summary_as_published(rows: DataFrame) -> DataFrame:
    """The monthly flight summary as it stood at the end of every month in which rows were loaded.

    Each flight adds what its version of a load month changes against the one
    before; the changes add up to the published figures.
    """
    load_month = month_start(F.col("loaded_at").cast("date"))
    versions = keyed_versions(rows).withColumn("loaded", load_month)
    latest = latest_per_key(versions, [*FLIGHT_KEY, "loaded"], ["C_cancellation", "ARR_delay_group"])
    figures = {"flights": F.lit(1), "cancelled": reports.cancelled().cast("int"),
               "arrived": reports.arrived().cast("int"),
               "delayed": F.coalesce(reports.arr_delayed(), F.lit(False)).cast("int")}
    values = latest.select(*FLIGHT_KEY, "loaded", *[v.alias(n) for n, v in figures.items()])
    history = Window.partitionBy(*FLIGHT_KEY).orderBy("loaded")
    changes = values.select("loaded", month_start(F.col("Flight_date")).alias("month_start"), *[
        (F.col(n) - F.lag(n, 1, 0).over(history)).alias(n) for n in figures])
    by_month = changes.groupBy("loaded", "month_start").agg(*[F.sum(n).alias(n) for n in figures])
    # One value per calendar month with loads.
    published = F.array(*[F.lit(r[0]) for r in rows.select(load_month).distinct().collect()]).cast("array<date>")
    return (by_month.withColumn("published_month", F.explode(F.filter(published, lambda m: m >= F.col("loaded"))))
            .groupBy("published_month", "month_start").agg(*[F.sum(n).alias(n) for n in figures])
            .select("published_month", "month_start", "flights", "cancelled",
                    _ratio(F.col("cancelled"), F.col("flights")).alias("cancel_rate"), "arrived", "delayed",
                    _ratio(F.col("delayed"), F.col("arrived")).alias("delay_rate")))


def aircraft_delay_chains(current_raw: DataFrame) -> DataFrame:
    """Unbroken runs of late legs that one aircraft flew in a day.

    A late leg carries on the run if the leg before it was late and ended
    where this one starts. ``current_raw`` carries TAIL_NUM and ARR_DELAY.
    """
    legs = current_raw.where((F.col("C_cancellation") == NOT_CANCELLED)
                             & F.col("TAIL_NUM").isNotNull() & F.col("CRS_DEP_time").isNotNull())
    day = Window.partitionBy("TAIL_NUM", "Flight_date").orderBy(
        "CRS_DEP_time", "Origin", "Dest", "C_airline", "Flight_num")
    late = F.coalesce(reports.arr_delayed(), F.lit(False))
    placed = legs.select(*FLIGHT_KEY, "TAIL_NUM", "Dest", "CRS_DEP_time", late.alias("late"),
                         lenient_int(F.col("ARR_DELAY")).alias("delay"))
    linked = placed.withColumn("leg", F.row_number().over(day)).withColumn(
        "carried_on", F.coalesce(F.lag("late").over(day) & (F.lag("Dest").over(day) == F.col("Origin")), F.lit(False)))
    starts = (F.col("late") & ~F.col("carried_on")).cast("int")
    chains = linked.withColumn("chain", F.sum(starts).over(day)).where("late").groupBy(
        "TAIL_NUM", "Flight_date", "chain").agg(
        F.min(F.struct("leg", "C_airline", "Flight_num", "Origin", "delay")).alias("first"),
        F.max(F.struct("leg", "Dest", "delay")).alias("last"), F.count(F.lit(1)).alias("legs"))
    return chains.select(F.col("TAIL_NUM").alias("tail_num"), "Flight_date", "first.C_airline", "first.Flight_num",
                         "first.Origin", F.col("last.Dest").alias("last_dest"), "legs",
                         F.col("first.delay").alias("first_delay"), F.col("last.delay").alias("last_delay"))


def carrier_delays_like_for_like(current: DataFrame) -> DataFrame:
    """Late arrivals per carrier beside those expected from where and when it flies.

    Flights are alike if they share origin, calendar month and scheduled hour.
    They are summed by carrier and kind first; what is compared are these sums.
    """
    kind = ["Origin", "month", "hour"]
    flown = current.where(F.col("ARR_delay_group").isNotNull() & F.col("CRS_DEP_time").isNotNull())
    sums = flown.groupBy("C_airline", "Origin", month_start(F.col("Flight_date")).alias("month"),
                         clock_hour(F.col("CRS_DEP_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("arrived"), F.count_if(F.col("ARR_delay_group") >= 1).alias("delayed"))
    alike = Window.partitionBy(*kind)
    share = F.sum("delayed").over(alike) / F.sum("arrived").over(alike)
    per_carrier = sums.withColumn("expected", F.col("arrived") * share).groupBy("C_airline").agg(
        F.sum("arrived").alias("arrived"), F.sum("delayed").alias("delayed"), F.sum("expected").alias("expected"))
    return per_carrier.withColumn("ratio", _ratio(F.col("delayed"), F.col("expected")))
