"""The six dimension tables of the flight star schema.

Carrier and cancellation dimensions are parsed from fixed positions of the
free-text data dictionary; airport and state dimensions are distinct origin
attributes of every landed row (dropped rows included); distance and delay
bands are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.labels import delay_label, distance_label
from runway.functions.text import first_token, split_key_value
from runway.operators.rows import append_default_member, distinct_rows
from runway.sources.dictionary import require_lines
from runway.sources.generated import generate_range, inline_table
from runway.sources.landed import resolve_columns

# Dictionary positions (0-based, blank lines count) read by the job.
CARRIER_LINES = (10, 20)
CANCELLATION_LINE = 49
# Member appended to the cancellation dimension for flights not cancelled.
NOT_CANCELLED_MEMBER = ("O", "Non-cancel")
# Generated bands: distance groups 0..25 of 250 miles, delay groups -1..187.
DISTANCE_GROUPS = (0, 26)
DELAY_GROUPS = (-1, 188)


def _fail(message: str, value=None):
    text = F.lit(message) if value is None else F.concat(F.lit(message), value)
    return F.raise_error(text)


def airline_dim(spark: SparkSession, lines: DataFrame,
                positions: tuple[int, int] = CARRIER_LINES) -> DataFrame:
    """Carrier code and name from one ``code: name`` pair per selected line.

    Text after a second colon is lost and apostrophes are deleted before
    white space is trimmed. A missing line or a line without a colon fails.
    """
    selected = require_lines(spark, lines, *positions)
    key, value, has_sep = split_key_value(F.col("line"))
    bad = _fail("carrier line without a colon: ", F.col("line"))
    return selected.select(
        F.when(~has_sep, bad).otherwise(key).alias("c_airline"),
        value.alias("airline_name"))


def cancellation_items(spark: SparkSession, lines: DataFrame,
                       line_no: int = CANCELLATION_LINE) -> DataFrame:
    """(item_no, item): the comma-separated items of the text after the line's first '('.

    The text ends before the next ')' or with the line. Items are untrimmed;
    empty pieces are kept. A missing line or a line without '(' fails.
    """
    line = require_lines(spark, lines, line_no, line_no + 1)
    inner = F.regexp_extract("line", r"[(]([^)]*)", 1)
    checked = F.when(~F.col("line").contains("("), _fail("cancellation line has no '(' list: ", F.col("line"))
                     ).otherwise(inner)
    return line.select(F.posexplode(F.split(checked, ",", -1)).alias("item_no", "item"))


def cancel_dim(spark: SparkSession, lines: DataFrame,
               line_no: int = CANCELLATION_LINE) -> DataFrame:
    """Cancellation codes and reasons, plus the not-cancelled member 'O'."""
    items = cancellation_items(spark, lines, line_no)
    key, value, has_sep = split_key_value(F.col("item"))
    bad = _fail("cancellation item without a colon: ", F.col("item"))
    parsed = items.select(F.when(~has_sep, bad).otherwise(key).alias("c_cancel"),
                          value.alias("cancel_des"))
    member = inline_table(spark, [NOT_CANCELLED_MEMBER], ["c_cancel", "cancel_des"])
    return append_default_member(parsed, member)


def origin_attributes(rows: DataFrame, names: list[str]) -> DataFrame:
    """Distinct origin attribute tuples of all landed rows, bound by name ignoring case."""
    actual = resolve_columns(rows, names)
    return distinct_rows(rows.select([F.col(a).alias(n) for a, n in zip(actual, names)]))


def port_loc_dim(rows: DataFrame) -> DataFrame:
    """Distinct (origin, city, state) triples, the city cut at its first comma afterwards.

    Cutting after deduplication is deliberate: two spellings that cut to the
    same city stay two rows.
    """
    triples = origin_attributes(rows, ["ORIGIN", "ORIGIN_CITY_NAME", "ORIGIN_STATE_ABR"])
    return triples.select(
        F.col("ORIGIN").alias("origin"),
        first_token(F.col("ORIGIN_CITY_NAME")).alias("origin_city_name"),
        F.col("ORIGIN_STATE_ABR").alias("origin_state_abr"))


def states_dim(rows: DataFrame) -> DataFrame:
    """Distinct (state code, state name) pairs of origins."""
    pairs = origin_attributes(rows, ["ORIGIN_STATE_ABR", "ORIGIN_STATE_NM"])
    return pairs.select(F.col("ORIGIN_STATE_ABR").alias("origin_state_abr"),
                        F.col("ORIGIN_STATE_NM").alias("origin_state_nm"))


def dist_group_dim(spark: SparkSession, groups: tuple[int, int] = DISTANCE_GROUPS) -> DataFrame:
    """Distance bands 0..25 of 250 miles with readable labels."""
    ids = generate_range(spark, *groups)
    return ids.select(F.col("id").alias("distance_group"),
                      distance_label(F.col("id")).alias("distance_range_in_miles"))


def delay_group_dim(spark: SparkSession, groups: tuple[int, int] = DELAY_GROUPS) -> DataFrame:
    """Delay bands -1..187 of 15 minutes: Early, On Time, then minute ranges."""
    ids = generate_range(spark, *groups)
    return ids.select(F.col("id").alias("delay_group"),
                      delay_label(F.col("id")).alias("delay_time_range_in_min"))
