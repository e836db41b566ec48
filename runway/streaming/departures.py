"""Departures per origin and hour from a stream of landed files, and a log of late rows.

A row is late when its event time is over a week behind the latest event time
of the files that arrived before its own (files arrive by earliest loaded_at,
then name). Late rows are logged, not counted. An hour is final, and written
once, when every later row of it would be late.

Micro-batch N writes the folders ``batch_id=N`` of three tables: ``late``,
``windows`` (hours final since the batch before, and the hours still open) and
last ``latest`` (the latest event time so far), which commits the batch. A
batch repeated after a stop rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.plans.fact import clean_rows
from runway.streaming.lines import dedup_landed_lines, run_available

LATENESS = "INTERVAL 7 DAYS"
WINDOW_SCHEMA = "origin string, window_start timestamp_ntz, departures bigint, batch_id int, final boolean"


def event_time(date: F.Column, clock: F.Column) -> F.Column:
    """Local timestamp of a date and an 'hh:mm' clock; NULL when either is NULL."""
    return F.try_make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                    F.substring(clock, 1, 2).cast("int"),
                                    F.substring(clock, 4, 2).cast("int"), F.lit(0))


def _time(text: str | None) -> F.Column:
    return F.lit(text).cast("timestamp_ntz")


def _windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{out_dir}/windows")


def _count_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    before = None
    if batch_id:
        before = spark.read.parquet(f"{out_dir}/latest/batch_id={batch_id - 1}").first()["latest"]
    latest = batch.agg(F.greatest(F.max("event_time"), _time(before)).cast("string")).first()[0]

    # One row per file of the batch.
    files = batch.groupBy("src_file").agg(F.min("loaded_at").alias("arrived"), F.max("event_time").alias("last"))
    earlier = Window.orderBy("arrived", "src_file").rowsBetween(Window.unboundedPreceding, -1)
    bounds = files.select("src_file", (F.greatest(F.max("last").over(earlier), _time(before)) - F.expr(LATENESS))
                          .alias("watermark"))
    timed = batch.where("event_time IS NOT NULL").join(bounds, "src_file")
    (timed.where("event_time < watermark").select("src_file", "src_line", "event_time", "watermark")
     .write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}"))

    counts = (timed.where("watermark IS NULL OR event_time >= watermark")
              .groupBy("origin", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("departures")))
    if batch_id:
        still_open = _windows(spark, out_dir).where((F.col("batch_id") == batch_id - 1) & ~F.col("final"))
        counts = (counts.unionByName(still_open.select(*counts.columns))
                  .groupBy("origin", "window_start").agg(F.sum("departures").alias("departures")))
    is_final = F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= _time(latest) - F.expr(LATENESS), F.lit(False))
    (counts.withColumn("final", is_final).write.mode("overwrite").partitionBy("final")
     .parquet(f"{out_dir}/windows/batch_id={batch_id}"))
    (spark.range(1).select(F.lit(latest).cast("string").alias("latest"))
     .write.mode("overwrite").parquet(f"{out_dir}/latest/batch_id={batch_id}"))


def count_departures(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Count the scheduled departures of all available landed lines, each line once."""
    cleaned = clean_rows(dedup_landed_lines(stream), keep=["src_file", "src_line", "loaded_at"], strict_date=False)
    events = cleaned.select("src_file", "src_line", "loaded_at", F.col("Origin").alias("origin"),
                            event_time(F.col("Flight_date"), F.col("CRS_DEP_time")).alias("event_time"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _count_batch(batch, batch_id, out_dir)
        batch.unpersist()

    run_available(events.writeStream.foreachBatch(process), checkpoint)


def hourly_departures(spark: SparkSession, out_dir: str, only_final: bool = False) -> DataFrame:
    """(origin, window_start, departures): the final hours and, unless ``only_final``, the open ones."""
    last = spark.read.parquet(f"{out_dir}/latest").agg(F.max("batch_id")).first()[0]
    wanted = F.col("final") & (F.col("batch_id") <= last)
    if not only_final:
        wanted = wanted | (F.col("batch_id") == last)
    return _windows(spark, out_dir).where(wanted).select("origin", "window_start", "departures")


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line that came too late, with its event time and the bound it missed."""
    return spark.read.parquet(f"{out_dir}/late").select("src_file", "src_line", "event_time", "watermark")
