"""Landed flight rows: reading and binding the columns the warehouse job uses.

The on-time extract is wide (dozens of columns) and its header spelling is
not under our control, so the job binds the sixteen fields it needs by name,
ignoring case, and never by position.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The sixteen raw fields the warehouse job reads, in header spelling.
JOB_COLUMNS = [
    "FL_DATE", "MKT_UNIQUE_CARRIER", "MKT_CARRIER_FL_NUM", "ORIGIN", "ORIGIN_CITY_NAME",
    "ORIGIN_STATE_ABR", "ORIGIN_STATE_NM", "DEST", "CRS_DEP_TIME", "DEP_TIME",
    "DEP_DELAY_GROUP", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY_GROUP", "CANCELLATION_CODE",
    "DISTANCE",
]
# Where a landed line came from: file name and 1-based data line.
LINEAGE_COLUMNS = ["src_file", "src_line"]

# CSV files whose headers are read at the same time.
HEADERS_AT_ONCE = 16

LANDED_TABLE = "ontime_rows"
DICTIONARY_TABLE = "dictionary_lines"
AIRPORT_LOOKUP_TABLE = "airport_lookup"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed flight rows, repeats included."""
    return read_table(spark, data_dir, LANDED_TABLE)


def read_dictionary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data dictionary as (line_no, line) rows."""
    return read_table(spark, data_dir, DICTIONARY_TABLE)


def read_airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport reference list."""
    return read_table(spark, data_dir, AIRPORT_LOOKUP_TABLE)


def resolve_columns(df: DataFrame, names: list[str]) -> list[str]:
    """Map each requested name to the frame's column of that name, ignoring case.

    Raises ``ValueError`` naming every requested column that has no match.
    """
    by_lower: dict[str, str] = {}
    for existing in df.columns:
        by_lower.setdefault(existing.lower(), existing)
    missing = [n for n in names if n.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return [by_lower[n.lower()] for n in names]


def bind_job_columns(df: DataFrame, keep_lineage: bool = True) -> DataFrame:
    """Select the sixteen job fields by name (any case), as stored text.

    Output names are the upper-case spellings of :data:`JOB_COLUMNS`, then
    ``src_file`` and ``src_line`` when ``keep_lineage``. A missing field fails
    here, before any data is read; other columns are ignored wherever they
    sit, and column pruning keeps them out of the scan.
    """
    wanted = JOB_COLUMNS + (LINEAGE_COLUMNS if keep_lineage else [])
    actual = resolve_columns(df, wanted)
    return df.select([F.col(f"`{a}`").alias(w) for a, w in zip(actual, wanted)])


def files_by_header(spark: SparkSession, path: str) -> list[tuple[str, list[str]]]:
    """(header line, files) for every distinct header, empty files left out.

    One task a file reads its first block and stops at the first line. File
    names and headers reach the driver, rows do not.
    """
    files = sorted(unquote(f) for f in spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        first_lines = pool.map(inheritable_thread_target(spark)(lambda f: spark.read.text(f).first()), files)
        groups: dict[str, list[str]] = {}
        for file, line in zip(files, first_lines):
            if line:
                groups.setdefault(line["value"], []).append(file)
    return sorted(groups.items())


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the sixteen job fields of headered on-time CSV files, every field as text.

    Each file's fields are bound by its own header, whatever its column order
    and letter case; a file that lacks one of them fails the read. Empty fields
    are NULL; no value is cast or trimmed. Each row gets ``src_file`` (the file
    name) and ``src_line`` (its 1-based data line), whatever the splits.
    """
    parts = []
    for _, files in files_by_header(spark, path):
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("mode", "FAILFAST").csv(files))
        parts.append(bind_job_columns(raw, keep_lineage=False).select(
            *JOB_COLUMNS,
            F.col("_metadata.file_name").alias("src_file"),
            F.col("_metadata.file_block_start").alias("_block_start"),
            F.monotonically_increasing_id().alias("_scan_pos")))
    if not parts:
        raise ValueError(f"no CSV file under {path}")
    # Ids rise within a block of a file, and every line has its own.
    tagged = reduce(DataFrame.unionByName, parts)
    in_block = Window.partitionBy("src_file", "_block_start").orderBy("_scan_pos")
    blocks = tagged.groupBy("src_file", "_block_start").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("src_file").orderBy("_block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    return (tagged.withColumn("_line", F.row_number().over(in_block))
            .join(starts, ["src_file", "_block_start"])
            .select(*JOB_COLUMNS, "src_file", (F.col("_before") + F.col("_line")).alias("src_line")))
