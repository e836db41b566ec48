"""Incremental fact load: one batch of newly landed files per run.

State lives in a folder of two Parquet tables, each partitioned by run
number:

* ``fact/run=N``: the fact rows the run appended;
* ``ledger/run=N``: the files the run loaded and the next free id.

A run writes its fact rows first and its ledger entry last; the ledger entry
is the commit. Readers and later runs only trust runs that have a ledger
entry, so a run stopped at any point is simply redone (its fact partition is
overwritten) and no row is lost or doubled. Ids continue across runs in the
order (earliest loaded_at of the file, src_file, src_line), counted before
rows without delay groups are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.dates import parse_us_date
from runway.operators.row_id import sequential_row_id
from runway.plans.fact import FACT_COLUMNS, clean_rows
from runway.sources import ledger
from runway.sources.landed import bind_job_columns


def load_new_files(spark: SparkSession, rows: DataFrame, state_dir: str) -> int:
    """Append the fact rows of files not loaded before; return the run number (0 if none)."""
    loaded = ledger.read_ledger(spark, state_dir)
    run, next_id = 1, 0
    if loaded is not None:
        last = loaded.agg(F.max("run").alias("run"), F.max("next_id").alias("next_id")).first()
        run, next_id = last["run"] + 1, last["next_id"]
    rows = ledger.rows_of_new_files(spark, rows, state_dir)
    files = rows.groupBy("src_file").agg(F.min("loaded_at").alias("_file_first"))
    bound = bind_job_columns(rows).join(files, "src_file")
    new_rows = bound.count()
    if new_rows == 0:
        return 0
    numbered = sequential_row_id(bound, ["_file_first", "src_file", "src_line"],
                                 id_col="flight_id", start=next_id)
    cleaned = clean_rows(numbered, keep=["flight_id", "FL_DATE"], strict_date=False)
    kept = cleaned.where(F.col("DEP_delay_group").isNotNull()
                         & F.col("ARR_delay_group").isNotNull())
    # The strict date sits above the filter, so only kept rows can fail the load.
    kept = kept.withColumn("Flight_date", parse_us_date(F.col("FL_DATE")))
    kept.select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{state_dir}/fact/run={run}")
    entry = files.select("src_file", F.lit(next_id + new_rows).cast("bigint").alias("next_id"))
    ledger.commit(entry, state_dir, run)
    return run


def loaded_fact(spark: SparkSession, state_dir: str) -> DataFrame:
    """The fact rows of every committed run."""
    last = ledger.last_run(spark, state_dir)
    if not last:
        raise ValueError(f"no committed load under {state_dir}")
    # Runs commit in order, and only the one after the last can be unfinished.
    return spark.read.parquet(f"{state_dir}/fact").where(F.col("run") <= last).select(*FACT_COLUMNS)
