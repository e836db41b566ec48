"""The files that a repeated load has taken in, one ledger entry per run.

An entry is written last, as a single part file that appears whole or not at
all, so it commits its run: a run without an entry is done again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_ledger(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Every committed (src_file, run), with what else the runs recorded; None before the first."""
    try:
        return spark.read.parquet(f"{state_dir}/ledger")
    except AnalysisException as error:
        # A first run that stopped before its entry may leave an empty folder.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def last_run(spark: SparkSession, state_dir: str) -> int:
    """Number of the latest committed run; 0 before the first."""
    ledger = read_ledger(spark, state_dir)
    return 0 if ledger is None else ledger.agg(F.max("run")).first()[0]


def rows_of_new_files(spark: SparkSession, rows: DataFrame, state_dir: str) -> DataFrame:
    """Rows of the files that no committed run has taken in."""
    ledger = read_ledger(spark, state_dir)
    if ledger is None:
        return rows
    return rows.join(ledger.select("src_file").distinct(), "src_file", "left_anti").select(*rows.columns)


def commit(files: DataFrame, state_dir: str, run: int) -> None:
    """Record the run's files (one row per file) and thereby commit it."""
    files.repartition(1).write.mode("overwrite").parquet(f"{state_dir}/ledger/run={run}")
