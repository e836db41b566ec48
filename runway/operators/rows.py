"""Row-level table operators: null filters, deduplication and appends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def default_if_null(c: Column, default: str) -> Column:
    """``c`` when not NULL, else the literal ``default`` (empty text stays empty)."""
    return F.coalesce(c, F.lit(default))


def drop_null_rows(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop a row when any column of ``subset`` is NULL; duplicates are kept."""
    return df.na.drop(how="any", subset=subset)


def distinct_rows(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``names`` (all columns by default); NULLs compare equal.

    Planned as a partial (map-side) and a final hash aggregate, so a hot
    tuple is collapsed before the shuffle.
    """
    return (df.select(*names) if names else df).distinct()


def append_default_member(df: DataFrame, member: DataFrame) -> DataFrame:
    """Append ``member`` rows by column name without deduplicating."""
    return df.unionByName(member)
