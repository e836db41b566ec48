"""The star-schema job: build and write the seven warehouse tables.

Tables are written one after another, each replacing whatever its location
held, in the order carrier, cancellation, airport, distance band, state,
delay band, fact. Because every write is a full overwrite and every table is
a deterministic function of the inputs, a job that stopped midway (even
inside a write) is repaired by simply running it again: each table then holds
exactly what one uninterrupted run writes.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.plans import dimensions
from runway.plans.fact import fact_dim
from runway.sources.dictionary import normalise_lines, read_text_lines
from runway.sources.landed import read_landed_csv

STAR_TABLES = ["airline_dim", "cancel_dim", "port_loc_dim", "dist_group_dim", "states_dim",
               "delay_group_dim", "fact_dim"]


def star_schema_builders(spark: SparkSession, rows: DataFrame, lines: DataFrame
                         ) -> dict[str, Callable[[], DataFrame]]:
    """Lazy builders of the seven tables, in write order."""
    return {
        "airline_dim": lambda: dimensions.airline_dim(spark, lines),
        "cancel_dim": lambda: dimensions.cancel_dim(spark, lines),
        "port_loc_dim": lambda: dimensions.port_loc_dim(rows),
        "dist_group_dim": lambda: dimensions.dist_group_dim(spark),
        "states_dim": lambda: dimensions.states_dim(rows),
        "delay_group_dim": lambda: dimensions.delay_group_dim(spark),
        "fact_dim": lambda: fact_dim(rows),
    }


def table_path(output: str, name: str) -> str:
    """Location of one warehouse table under the output location."""
    return f"{output.rstrip('/')}/{name}.parquet"


def build_star_schema(spark: SparkSession, rows: DataFrame, lines: DataFrame,
                      output: str, tables: list[str] | None = None) -> DataFrame:
    """Write the warehouse tables under ``output``; return (table_name, row_count).

    ``tables`` limits the run to some tables (all seven by default). The
    counts are read back from the written Parquet files.
    """
    builders = star_schema_builders(spark, rows, lines)
    names = tables or STAR_TABLES
    for name in names:
        builders[name]().write.mode("overwrite").parquet(table_path(output, name))
    return written_table_counts(spark, output, names)


def written_table_counts(spark: SparkSession, output: str, names: list[str]) -> DataFrame:
    """(table_name, row_count) of tables as they stand under ``output``."""
    counts = [spark.read.parquet(table_path(output, n)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def main(argv: list[str] | None = None) -> None:
    """``spark-submit -m runway.plans.star_schema --rows R --dictionary D --output O``.

    Flight rows may be Parquet or headered CSV; the dictionary may be a
    (line_no, line) Parquet table or a text file.
    """
    parser = argparse.ArgumentParser(description="Build the flight star schema.")
    parser.add_argument("--rows", required=True, help="landed flight rows location")
    parser.add_argument("--dictionary", required=True, help="data dictionary location")
    parser.add_argument("--output", required=True, help="warehouse output location")
    parser.add_argument("--rows-format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--dictionary-format", choices=["parquet", "text"], default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("flight star schema").getOrCreate()
    rows = (spark.read.parquet(args.rows) if args.rows_format == "parquet"
            else read_landed_csv(spark, args.rows))
    lines = (spark.read.parquet(args.dictionary) if args.dictionary_format == "parquet"
             else read_text_lines(spark, args.dictionary))
    build_star_schema(spark, rows, normalise_lines(lines), args.output).show()


if __name__ == "__main__":
    main()
