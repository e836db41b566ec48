"""Column-level table operators: pick, rename, derive and drop columns.

Each builds a single ``select`` so Catalyst sees one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.sources.landed import resolve_columns


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def project_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Pick and order columns by name ignoring case; outputs take the requested spelling."""
    actual = resolve_columns(df, names)
    return df.select([_ref(a).alias(n) for a, n in zip(actual, names)])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name in one projection; values are untouched."""
    return df.toDF(*[c.lower() for c in df.columns])


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` (matched ignoring case) to ``new``; a missing column fails."""
    (actual,) = resolve_columns(df, [old])
    return df.select([_ref(c).alias(new) if c == actual else _ref(c) for c in df.columns])


def derive_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add computed columns; one whose name matches an existing column ignoring case replaces it.

    Replaced columns leave their position and the new ones are appended in
    the order given, so no name appears twice.
    """
    replaced = {n.lower() for n in exprs}
    kept = [_ref(c) for c in df.columns if c.lower() not in replaced]
    return df.select(kept + [e.alias(n) for n, e in exprs.items()])


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove columns matched ignoring case; names that do not exist are ignored."""
    dropped = {n.lower() for n in names}
    return df.select([_ref(c) for c in df.columns if c.lower() not in dropped])
