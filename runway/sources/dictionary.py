"""The free-text data dictionary as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.text import remove_final_cr


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as (line_no int, line string), 0-based, blank lines included.

    The file is read whole, CRLF and lone CR endings become LF, one final
    newline is dropped, and the text is split into numbered lines with
    ``posexplode``. Each file is one row, so this suits dictionaries, not
    bulk data. With several files, ``src_file`` tells them apart.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("text"), F.col("_metadata.file_name").alias("src_file"))
    normalised = F.regexp_replace(F.regexp_replace("text", "\r\n?", "\n"), "\n\\z", "")
    return whole.select(
        "src_file", F.posexplode(F.split(normalised, "\n", -1)).alias("line_no", "line"))


def normalise_lines(lines: DataFrame) -> DataFrame:
    """Numbered lines with one trailing carriage return removed from each line."""
    return lines.select(F.col("line_no").cast("int").alias("line_no"),
                        remove_final_cr(F.col("line")).alias("line"))


def select_lines(lines: DataFrame, start: int, stop: int) -> DataFrame:
    """Lines with ``start <= line_no < stop``, unchanged."""
    return lines.where(F.col("line_no").between(start, stop - 1))


def require_lines(spark: SparkSession, lines: DataFrame, start: int, stop: int) -> DataFrame:
    """Lines ``start..stop-1``; a missing position fails the job when evaluated.

    The expected positions come from ``spark.range`` and are left-joined to
    the dictionary, so the check runs inside the Spark job, not on the
    driver.
    """
    wanted = spark.range(start, stop).select(F.col("id").cast("int").alias("line_no"))
    present = select_lines(lines, start, stop).select("line_no", "line")
    joined = wanted.join(present, "line_no", "left")
    missing = F.raise_error(F.concat(F.lit("data dictionary has no line "),
                                     F.col("line_no").cast("string")))
    return joined.select(
        "line_no", F.when(F.col("line").isNull(), missing).otherwise(F.col("line")).alias("line"))
