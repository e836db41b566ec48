"""Readable labels for bucket numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the two delay groups that are not shown as a minute range.
EARLY_LABEL = "Early"
ON_TIME_LABEL = "On Time"


def range_label(i: Column, width: int, noun: str) -> Column:
    """'<i*w> <= <noun> < <(i+1)*w>' for bucket ``i`` of width ``w``."""
    lo = (i.cast("bigint") * width).cast("string")
    hi = ((i.cast("bigint") + 1) * width).cast("string")
    return F.concat(lo, F.lit(f" <= {noun} < "), hi)


def override_labels(i: Column, overrides: dict[int, str], default: Column) -> Column:
    """Fixed labels for some bucket numbers, ``default`` for the rest."""
    out = None
    for key, label in overrides.items():
        out = (F.when(i == key, F.lit(label)) if out is None
               else out.when(i == key, F.lit(label)))
    return default if out is None else out.otherwise(default)


def distance_label(i: Column) -> Column:
    """Label of a 250-mile distance group."""
    return range_label(i, 250, "distance")


def delay_label(i: Column) -> Column:
    """Label of a 15-minute delay group: Early, On Time or its minute range."""
    return override_labels(i, {-1: EARLY_LABEL, 0: ON_TIME_LABEL},
                           range_label(i, 15, "delay time"))
