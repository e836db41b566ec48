"""Stored tables kept current by merging newly landed files into them.

``table/run=N`` holds the whole table as run N left it, and the ledger names
the files merged so far. A run reads the version before it and commits with
its ledger entry, so a stopped run is done again from unchanged input, and a
file that was merged already changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runway.sources import ledger


def merge_new_files(spark: SparkSession, rows: DataFrame, state_dir: str,
                    merge: Callable[[DataFrame, DataFrame | None], DataFrame]) -> int:
    """Merge the files not merged before; return the run number (0 if there are none).

    ``merge(rows, current)`` gives the new table; ``current`` is None at first.
    """
    new_rows = ledger.rows_of_new_files(spark, rows, state_dir)
    files = new_rows.select("src_file").distinct()
    if files.isEmpty():
        return 0
    last = ledger.last_run(spark, state_dir)
    current = stored_table(spark, state_dir) if last else None
    merge(new_rows, current).write.mode("overwrite").parquet(f"{state_dir}/table/run={last + 1}")
    ledger.commit(files, state_dir, last + 1)
    return last + 1


def stored_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The table as the latest committed run left it."""
    return spark.read.parquet(f"{state_dir}/table/run={ledger.last_run(spark, state_dir)}")
