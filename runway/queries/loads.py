"""Incremental and batch-merge loads over the landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.plans import incremental, star_schema
from runway.plans.fact import fact_dim
from runway.sources import csv_lines, landed, sinks


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows loaded incrementally into fresh state: a run that loads every new
    file, then a run that finds none and changes nothing."""
    state = sinks.shared_work_dir(spark, "incremental")
    rows = landed.read_landed_rows(spark, data_dir)
    incremental.load_new_files(spark, rows, state)
    incremental.load_new_files(spark, rows, state)
    return incremental.loaded_fact(spark, state)


def raw_csv_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from CSV files landed line by line; return its fact rows with their lines."""
    work = sinks.shared_work_dir(spark, "csv-warehouse")
    lines = landed.read_table(spark, data_dir, "raw_csv_lines")
    rows = sinks.sink_parquet(csv_lines.flight_rows(lines), f"{work}/rows")
    star_schema.build_star_schema(spark, rows, landed.read_dictionary_lines(spark, data_dir), f"{work}/warehouse")
    return fact_dim(rows, lineage=True)
