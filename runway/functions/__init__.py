"""Scalar ``Column -> Column`` functions used by the warehouse job."""

from runway.functions.clocks import actual_clock, clock_hour, scheduled_clock
from runway.functions.dates import month_start, parse_us_date, try_parse_us_date, week_start
from runway.functions.labels import delay_label, distance_label, override_labels, range_label
from runway.functions.numbers import fixed_width_bucket, lenient_int
from runway.functions.text import (
    clean_field,
    extract_parenthesized,
    first_token,
    remove_final_cr,
    split_key_value,
    strip_quotes,
    strip_whitespace,
    zero_pad,
)

__all__ = [
    "actual_clock", "clean_field", "clock_hour", "delay_label", "distance_label",
    "extract_parenthesized", "first_token", "fixed_width_bucket", "lenient_int",
    "month_start", "override_labels", "parse_us_date", "range_label", "remove_final_cr",
    "scheduled_clock", "split_key_value", "strip_quotes", "strip_whitespace",
    "try_parse_us_date", "week_start", "zero_pad",
]
