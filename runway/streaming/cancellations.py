"""Daily flights and cancellations per carrier, kept current as restated rows land.

The stream's state holds the latest version of every flight. Each micro-batch
N writes the flights it changed to ``flights/batch_id=N`` and counts the days
they belong to again, into ``days/batch_id=N``; the latest count of a day
holds. A batch repeated after a stop rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.operators.latest import LANDING_ORDER
from runway.plans.current import FLIGHT_KEY, keyed_versions
from runway.plans.fact import NOT_CANCELLED
from runway.streaming.lines import run_available

DAY = ["Flight_date", "C_airline"]


def count_cancellations(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Bring the daily counts up to date with all available landed rows."""
    cancelled = (F.col("C_cancellation") != NOT_CANCELLED).alias("cancelled")
    latest = (keyed_versions(stream).groupBy(*FLIGHT_KEY)
              .agg(F.max(F.struct(*LANDING_ORDER, cancelled)).alias("latest")))

    def process(changed: DataFrame, batch_id: int) -> None:
        (changed.select(*FLIGHT_KEY, "latest.cancelled")
         .write.mode("overwrite").parquet(f"{out_dir}/flights/batch_id={batch_id}"))
        flights = changed.sparkSession.read.parquet(f"{out_dir}/flights").where(F.col("batch_id") <= batch_id)
        days = flights.where(F.col("batch_id") == batch_id).select(*DAY).distinct()
        (flights.join(days, DAY, "left_semi")
         .groupBy(*FLIGHT_KEY).agg(F.max_by("cancelled", "batch_id").alias("cancelled"))
         .groupBy(*DAY).agg(F.count(F.lit(1)).alias("flights"), F.count_if("cancelled").alias("cancelled"))
         .write.mode("overwrite").parquet(f"{out_dir}/days/batch_id={batch_id}"))

    run_available(latest.writeStream.outputMode("update").foreachBatch(process), checkpoint)


def daily_cancellations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Flights, cancelled flights and their share per (Flight_date, C_airline)."""
    latest = F.max(F.struct("batch_id", "flights", "cancelled")).alias("latest")
    return (spark.read.parquet(f"{out_dir}/days").groupBy(*DAY).agg(latest)
            .select(*DAY, "latest.flights", "latest.cancelled")
            .withColumn("cancel_rate", F.col("cancelled") / F.col("flights")))
