"""Landed flight files as a stream: each line once, and the fact rows made of them.

Every job runs all input that is available and keeps its progress and state in
a checkpoint location; started again from there, it neither loses nor repeats
a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from runway.plans.fact import CLEAN_COLUMNS, clean_rows, has_delay_groups

# Keeps state on disk, so that it may outgrow an executor's memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landed_stream(spark: SparkSession, path: str, schema: T.StructType,
                       files_per_batch: int | None = None) -> DataFrame:
    """Landed Parquet files (a folder or one file) as a stream, oldest file first."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream reads folders and patterns only; this pattern matches just the path.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def dedup_landed_lines(stream: DataFrame) -> DataFrame:
    """The first delivery of every (src_file, src_line), however late a copy comes.

    The keys of all lines stay in state: with a time limit on them, a file
    that lands late would lose lines.
    """
    return stream.dropDuplicates(["src_file", "src_line"])


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over all available input and wait for its end."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def append_lines(stream: DataFrame, sink_dir: str, checkpoint: str) -> None:
    """Append every landed line once to a Parquet table."""
    run_available(dedup_landed_lines(stream).writeStream.format("parquet").option("path", sink_dir), checkpoint)


def append_fact_rows(stream: DataFrame, sink_dir: str, checkpoint: str) -> None:
    """Append cleaned fact rows (without ids) to a Parquet table."""
    lines = dedup_landed_lines(stream.where(has_delay_groups()))
    facts = clean_rows(lines, keep=["src_file", "src_line"]).select("src_file", "src_line", *CLEAN_COLUMNS)
    run_available(facts.writeStream.format("parquet").option("path", sink_dir), checkpoint)
