"""Airport dimensions maintained from landed rows.

``merge_port_loc_dim`` keeps one row per origin code with its latest
spelling; it is an upsert, so it can be fed batch by batch. The other
builders describe every airport seen as origin or destination and check the
codes against the airport reference list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.functions.text import first_token, strip_whitespace
from runway.operators.latest import LANDING_ORDER, latest_struct_agg
from runway.operators.similar_text import join_similar

AIRPORT_DIM_COLUMNS = ["origin", "origin_city_name", "origin_state_abr", "first_seen", "last_seen"]


def _sightings(rows: DataFrame) -> DataFrame:
    """Per origin code: the latest row's spelling and the first and last sighting."""
    return rows.groupBy(F.col("ORIGIN").alias("origin")).agg(
        latest_struct_agg(LANDING_ORDER, ["ORIGIN_CITY_NAME", "ORIGIN_STATE_ABR"], "_latest"),
        F.min("loaded_at").alias("first_seen"), F.max("loaded_at").alias("last_seen"))


def merge_port_loc_dim(rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert a batch of landed rows into the airport dimension.

    One row per distinct ORIGIN: the city before the first comma, trimmed,
    and the state, both from the origin's latest landed row (latest
    loaded_at, then src_file, then src_line), plus first and last sighting.
    ``current`` is an earlier result of this function (with its hidden
    ``_latest`` column); merging the same batch twice changes nothing.
    """
    merged = _sightings(rows)
    if current is not None:
        both = current.select("origin", "_latest", "first_seen", "last_seen").unionByName(merged)
        merged = both.groupBy("origin").agg(
            F.max("_latest").alias("_latest"), F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"))
    return merged.select(
        "origin",
        strip_whitespace(first_token(F.col("_latest.ORIGIN_CITY_NAME"))).alias("origin_city_name"),
        F.col("_latest.ORIGIN_STATE_ABR").alias("origin_state_abr"),
        "first_seen", "last_seen", "_latest")


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per landed (src_file, src_line); copies of a line are identical."""
    return rows.dropDuplicates(["src_file", "src_line"])


def _most_frequent(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Most frequent ``value`` per ``key`` (ties: smallest value) as column ``name``."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v")))
    return counts.groupBy(key).agg(best.alias("_best")).select(key, F.col("_best._v").alias(name))


def complete_airport_dim(rows: DataFrame) -> DataFrame:
    """One row per airport seen as origin or destination of a distinct landed line."""
    lines = distinct_lines(rows)
    sides = lines.select(F.explode(F.array(
        F.struct(F.col("ORIGIN").alias("code"), F.col("ORIGIN_CITY_NAME").alias("city_text"),
                 F.col("ORIGIN_STATE_ABR").alias("state"), F.lit(1).alias("o"), F.lit(0).alias("d")),
        F.struct(F.col("DEST").alias("code"), F.col("DEST_CITY_NAME").alias("city_text"),
                 F.col("DEST_STATE_ABR").alias("state"), F.lit(0).alias("o"), F.lit(1).alias("d"))
    )).alias("a")).select("a.*").withColumn(
        "city", strip_whitespace(first_token(F.col("city_text"))))
    cities = _most_frequent(sides, "code", "city", "city")
    states = _most_frequent(sides, "code", "state", "state_abr")
    counts = sides.groupBy("code").agg(F.sum("o").cast("bigint").alias("as_origin"),
                                       F.sum("d").cast("bigint").alias("as_dest"))
    return (counts.join(cities, "code").join(states, "code")
            .select("code", "city", "state_abr", "as_origin", "as_dest"))


def conform_airports_to_lookup(airports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Check every seen airport code against the reference list."""
    ref = lookup.select(F.col("code").alias("_code"), "airport_id",
                        F.col("city_name").alias("lookup_city"))
    joined = airports.join(ref, airports.code == ref._code, "left")
    same = F.lower(strip_whitespace(F.col("city"))) == F.lower(strip_whitespace(F.col("lookup_city")))
    return joined.select(
        "code", "city", F.col("_code").isNotNull().alias("in_lookup"), "airport_id",
        "lookup_city", F.when(F.col("_code").isNotNull(), same).alias("city_matches"))


def airport_city_spellings(rows: DataFrame) -> DataFrame:
    """Every (origin, city text) pair of distinct lines with counts and sightings."""
    pairs = distinct_lines(rows).groupBy(
        F.col("ORIGIN").alias("origin"), F.col("ORIGIN_CITY_NAME").alias("city_text")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("loaded_at").alias("first_seen"),
        F.max("loaded_at").alias("last_seen"))
    return pairs.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("origin")))


def city_spelling_matches(rows: DataFrame, lookup: DataFrame, edits: int = 2) -> DataFrame:
    """City spellings of the flight rows beside the reference cities at most ``edits`` edits away."""
    plain = lambda text: F.lower(strip_whitespace(first_token(text)))
    sides = F.array("ORIGIN_CITY_NAME", "DEST_CITY_NAME")
    texts = rows.select(F.explode(sides).alias("text")).distinct()
    cities = texts.select(plain(F.col("text")).alias("city")).distinct()
    reference = lookup.select("airport_id", plain(F.col("city_name")).alias("lookup_city"))
    return join_similar(cities, reference, "city", "lookup_city", edits).select(
        "city", "airport_id", "lookup_city", "edits")
