"""Approximate reports and samples for fast exploratory work.

Sketches are Spark's built-in mergeable aggregates (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for percentiles), so each
partition builds a small sketch and only sketches cross the shuffle. The
sample is a deterministic hash of the flight key, so it needs no shuffle and
gives the same rows for the same seed however the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.functions.numbers import lenient_int

# Relative standard deviation of the distinct-tail estimate (1%).
TAIL_RSD = 0.01
# Accuracy parameter of the percentile summaries (rank error about 1/10000).
QUANTILE_ACCURACY = 10000


def approx_distinct_tails_by_carrier(current_raw: DataFrame, rsd: float = TAIL_RSD) -> DataFrame:
    """Estimated distinct tail numbers per carrier."""
    return (current_raw.where(F.col("TAIL_NUM").isNotNull())
            .groupBy("C_airline")
            .agg(F.approx_count_distinct("TAIL_NUM", rsd).cast("double").alias("tails")))


def approx_delay_quantiles_by_carrier(current_raw: DataFrame,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay minutes per carrier."""
    delays = current_raw.select("C_airline", lenient_int(F.col("DEP_DELAY")).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (delays.where(F.col("delay").isNotNull()).groupBy("C_airline")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("C_airline", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_routes(current: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all flights, with their counts.

    Route counts are combined map-side, so the shuffle carries one partial
    count per route and partition; the result is exact, well inside the
    tolerance a sketch would need. The total comes from a window over the
    route table, whose size is bounded by the number of airport pairs.
    """
    routes = current.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    return (routes.withColumn("_total", total)
            .where(F.col("flights") >= F.lit(share) * F.col("_total"))
            .select("Origin", "Dest", "flights"))


# Default seed of the exploratory sample.
SAMPLE_SEED = 20200101


def stratified_flight_sample(current: DataFrame, fraction: float = 0.01,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """About ``fraction`` of flights within every carrier, chosen by a seeded key hash.

    Each flight is kept when a 64-bit hash of (seed, flight key) falls in
    the lowest ``fraction`` of the hash range, so every flight has the same
    chance, independently of its other columns, and each carrier is sampled
    at the same rate.
    """
    h = F.xxhash64(F.lit(seed), "Flight_date", "C_airline", "Flight_num", "Origin")
    unit = (F.shiftright(h, 11).cast("double") + F.lit(2.0 ** 52)) / F.lit(2.0 ** 53)
    return (current.where(unit < fraction)
            .select("Flight_date", "C_airline", "Flight_num", "Origin", "Dest"))
