"""Latest version per key: the merge rule behind restated flights and airports.

The winner of a key is the row with the greatest ordering tuple (for landed
rows: loaded_at, then src_file, then src_line). It is found with one
aggregate, ``max(struct(order..., values...))``, which Spark computes
map-side before the shuffle, so a key holding a large share of the rows
costs no more than any other key. A window ``row_number`` would instead
pull every row of a key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Landing order: later loaded_at wins, ties by src_file, then src_line.
LANDING_ORDER = ["loaded_at", "src_file", "src_line"]


def latest_struct(order: list[str], values: list[str]) -> Column:
    """Struct whose ordering is ``order``; it also carries ``values``."""
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in values]
    return F.struct(*fields)


def latest_per_key(df: DataFrame, key: list[str], values: list[str],
                   order: list[str] = LANDING_ORDER,
                   extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per ``key``: the key, the winner's ``values`` and ``extra_aggs``.

    ``values`` may include order columns; they are carried separately.
    """
    winner = F.max(latest_struct(order, values)).alias("_latest")
    grouped = df.groupBy(*key).agg(winner, *(extra_aggs or []))
    extras = [c for c in grouped.columns if c not in key and c != "_latest"]
    return grouped.select(*key, *[F.col(f"_latest.{v}").alias(v) for v in values], *extras)


def latest_columns(df: DataFrame, key: list[str], values: list[str],
                   order: list[str] = LANDING_ORDER, extra_aggs: list[Column] | None = None) -> DataFrame:
    """Like :func:`latest_per_key`, with an aggregate of its own for each of ``values``.

    The optimiser drops those that a report does not read, and with them their
    columns from the scan. For readers of most columns one struct is cheaper.
    """
    place = F.struct(*order)
    return df.groupBy(*key).agg(*[F.max_by(v, place).alias(v) for v in values], *(extra_aggs or []))


def latest_struct_agg(order: list[str], values: list[str], name: str) -> Column:
    """Aggregate picking the row with the greatest ordering tuple, as a struct."""
    return F.max(latest_struct(order, values)).alias(name)
