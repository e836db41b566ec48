"""Current flights stored by month, updated with newly delivered files.

A load takes in all files delivered since the last one, as if they came one
after another in byte order of their names, and tells what each changed. It
writes only the months that its files have flights for, each once, as a new
folder ``flights/run=N/month_start=M``; all other months keep the files they
have. The ledger entry written last commits the load and names its months, so
readers find each month in the latest committed run that wrote it, and a load
that stopped midway is done again from unchanged input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.dates import month_start
from runway.operators.latest import latest_per_key
from runway.plans.current import CURRENT_COLUMNS, FLIGHT_KEY, current_flights, keyed_versions
from runway.sources import ledger
from runway.sources.landed import LINEAGE_COLUMNS
from runway.sources.sinks import checkpoint_dir

# The runs that first stored a flight and that last changed it.
RUN_COLUMNS = ["added_in", "changed_in"]
MONTH_KEY = ["month_start", *FLIGHT_KEY]
_VALUES = [c for c in CURRENT_COLUMNS if c not in [*FLIGHT_KEY, "versions"]]


def _stored_months(spark: SparkSession, state_dir: str) -> dict:
    """Where each stored month is: the folder of the latest run that wrote it."""
    loads = ledger.read_ledger(spark, state_dir)
    if loads is None:
        return {}
    months = loads.select("run", F.explode("months.month_start").alias("month"))
    latest = months.groupBy("month").agg(F.max("run").alias("run")).collect()
    return {r.month: f"{state_dir}/flights/run={r.run}/month_start={r.month}" for r in latest}


def _read(spark: SparkSession, state_dir: str, paths: list[str]) -> DataFrame:
    stored = spark.read.option("basePath", f"{state_dir}/flights").parquet(*paths)
    return stored.select(*CURRENT_COLUMNS, *RUN_COLUMNS)


def _with_month(flights: DataFrame) -> DataFrame:
    return flights.withColumn("month_start", month_start(F.col("Flight_date")))


def merge_changes(flights: DataFrame) -> DataFrame:
    """One row per flight of stored and incoming ``flights``, ready to be written by month.

    Rows are shuffled once, in ranges of month and flight key: a partition
    then has few months, sorted, and each month gets few files.
    """
    return latest_per_key(
        _with_month(flights).repartitionByRange(*MONTH_KEY), MONTH_KEY, [*_VALUES, "changed_in", "loaded_from"],
        order=["changed_in"], extra_aggs=[F.sum("versions").alias("versions"), F.min("added_in").alias("added_in")])


def _write(flights: DataFrame, state_dir: str, run: int) -> DataFrame:
    """Write ``flights`` by ``month_start`` and return them read back."""
    folder = f"{state_dir}/flights/run={run}"
    flights.write.mode("overwrite").partitionBy("month_start").parquet(folder)
    return flights.sparkSession.read.parquet(folder)


def _changes(written: DataFrame, run: int) -> DataFrame:
    """What each file of the run changed: (src_file, months), a struct for each month it has flights for."""
    added = F.col("added_in") == run
    before = written.groupBy("month_start").agg(F.count_if(~added).alias("before"))
    by_file = (written.where(F.col("changed_in") == run)
               .select("month_start", added.alias("added"), F.posexplode("loaded_from").alias("place", "src_file"))
               .groupBy("month_start", "src_file").agg(
                   F.count_if(F.col("added") & (F.col("place") == 0)).alias("inserted"),
                   F.count(F.lit(1)).alias("loaded")))
    so_far = Window.partitionBy("month_start").orderBy("src_file").rowsBetween(Window.unboundedPreceding, 0)
    months = by_file.join(before, "month_start").select(
        "src_file", F.struct("month_start", "inserted", (F.col("loaded") - F.col("inserted")).alias("replaced"),
                             (F.col("before") + F.sum("inserted").over(so_far)).alias("flights")).alias("month"))
    return months.groupBy("src_file").agg(F.collect_list("month").alias("months"))


def store_by_month(spark: SparkSession, rows: DataFrame, state_dir: str) -> int:
    """Begin the stored table with the current flights of landed ``rows``; return the run number.

    Rows with a NULL in the flight key are ignored; without any flight there is
    nothing to begin with, which is an error.
    """
    flights = current_flights(rows, whole=True).drop("src_line").withColumns({c: F.lit(1) for c in RUN_COLUMNS})
    stored = F.count(F.lit(1))
    # Rebalancing gives each month few files and splits the large ones.
    months = _write(_with_month(flights).hint("rebalance", "month_start"), state_dir, 1).groupBy("month_start").agg(
        stored.alias("inserted"), F.lit(0).cast("long").alias("replaced"), stored.alias("flights"))
    listed = months.agg(F.collect_list(F.struct(*months.columns))).scalar()
    ledger.commit(rows.select("src_file").distinct().withColumn("months", listed), state_dir, 1)
    return 1


def load_files(spark: SparkSession, rows: DataFrame, files: DataFrame, state_dir: str) -> int:
    """Merge the newly delivered ``files`` (src_file); return the run number, 0 if all were loaded before.

    ``rows`` has the job fields with ``src_file`` and ``src_line``; only those
    of new files count. A file is newer than all that is stored and than the
    files before it in byte order, and within it the larger line is. A row with
    a NULL in the flight key is ignored; one whose date does not parse fails
    the load and leaves the table as it was.
    """
    checkpoint_dir(spark)
    new = ledger.rows_of_new_files(spark, files.select("src_file").distinct(), state_dir).checkpoint()
    if new.isEmpty():
        return 0
    run = ledger.last_run(spark, state_dir) + 1
    fresh = rows.join(F.broadcast(new), "src_file", "left_semi")
    if "loaded_at" not in fresh.columns:
        fresh = fresh.withColumn("loaded_at", F.lit(None).cast("timestamp"))
    incoming = latest_per_key(
        keyed_versions(fresh).repartition(*FLIGHT_KEY), FLIGHT_KEY, _VALUES, order=LINEAGE_COLUMNS, extra_aggs=[
            F.count_distinct(*LINEAGE_COLUMNS).alias("versions"),
            F.array_sort(F.collect_set("src_file")).alias("loaded_from")])
    incoming = incoming.withColumns({c: F.lit(run) for c in RUN_COLUMNS}).checkpoint()
    touched = {r[0] for r in incoming.select(month_start(F.col("Flight_date"))).distinct().collect()}
    nothing = F.expr("CAST(array() AS array<struct<month_start:date,inserted:bigint,replaced:bigint,flights:bigint>>)")
    if not touched:
        ledger.commit(new.withColumn("months", nothing), state_dir, run)
        return run
    paths = [path for month, path in _stored_months(spark, state_dir).items() if month in touched]
    both = _read(spark, state_dir, paths).unionByName(incoming, allowMissingColumns=True) if paths else incoming
    changes = _changes(_write(merge_changes(both), state_dir, run), run)
    ledger.commit(new.join(changes, "src_file", "left").select(
        "src_file", F.coalesce("months", nothing).alias("months")), state_dir, run)
    return run


def load_file(spark: SparkSession, rows: DataFrame, src_file: str, state_dir: str) -> int:
    """Merge one newly delivered file, see :func:`load_files`."""
    return load_files(spark, rows, spark.range(1).select(F.lit(src_file).alias("src_file")), state_dir)


def stored_flights(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current flights of all months."""
    return _read(spark, state_dir, list(_stored_months(spark, state_dir).values())).select(*CURRENT_COLUMNS)


def load_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """What every load changed: run, src_file, month_start, inserted, replaced, flights."""
    return ledger.read_ledger(spark, state_dir).select("run", "src_file", F.inline("months"))
