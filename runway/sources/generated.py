"""Small tables made from parameters: literal rows and integer ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def inline_table(spark: SparkSession, rows: list[tuple], names: list[str],
                 types: list[T.DataType] | None = None) -> DataFrame:
    """A named-column table of literal rows; columns are strings unless typed."""
    types = types or [T.StringType()] * len(names)
    schema = T.StructType([T.StructField(n, t, True) for n, t in zip(names, types)])
    return spark.createDataFrame(rows, schema)


def generate_range(spark: SparkSession, start: int, stop: int) -> DataFrame:
    """One row per integer in ``[start, stop)``, in bigint column ``id``."""
    return spark.range(start, stop)
