"""Streaming queries: the landed table read as a stream into fresh state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.sources import landed, sinks
from runway.streaming import cancellations, departures, lines


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = landed.read_landed_rows(spark, data_dir).schema
    return lines.read_landed_stream(spark, f"{data_dir.rstrip('/')}/{landed.LANDED_TABLE}.parquet", schema)


def stream_dedup_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line once, whatever was delivered again."""
    work = sinks.shared_work_dir(spark, "lines")
    stream = _stream(spark, data_dir)
    lines.append_lines(stream, f"{work}/rows", f"{work}/checkpoint")
    first = ["src_file", "src_line", "loaded_at"]
    return spark.read.parquet(f"{work}/rows").select(*first, *[c for c in stream.columns if c not in first])


def stream_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned fact rows, each landed line once, with the line they come from."""
    work = sinks.shared_work_dir(spark, "fact-rows")
    lines.append_fact_rows(_stream(spark, data_dir), f"{work}/rows", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/rows")


def _count_departures(spark: SparkSession, data_dir: str) -> str:
    work = sinks.shared_work_dir(spark, "departures")
    departures.count_departures(_stream(spark, data_dir), f"{work}/tables", f"{work}/checkpoint")
    return f"{work}/tables"


def stream_hourly_departures_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled departures per origin and hour, without rows that landed too late."""
    return departures.hourly_departures(spark, _count_departures(spark, data_dir))


def stream_late_row_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines that came too late for the hourly departures."""
    return departures.late_rows(spark, _count_departures(spark, data_dir))


def stream_daily_cancellations_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and cancellations per day and carrier, after all restatements."""
    work = sinks.shared_work_dir(spark, "cancellations")
    cancellations.count_cancellations(_stream(spark, data_dir), f"{work}/tables", f"{work}/checkpoint")
    return cancellations.daily_cancellations(spark, f"{work}/tables")
