"""Queries of the star-schema job and of the operators it is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway import functions as fn
from runway.operators import columns as colops
from runway.operators import rows as rowops
from runway.operators.row_id import sequential_row_id as sequential_ids
from runway.plans import dimensions, fact, star_schema
from runway.queries import sql_fragments as S
from runway.sources import dictionary, generated, landed, sinks


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_landed_rows(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_dictionary_lines(spark, data_dir)


def _distinct_texts(df: DataFrame, names: list[str]) -> DataFrame:
    """Distinct non-NULL values found in any of ``names``, as column ``text``."""
    values = F.explode(F.array(*[F.col(n) for n in names])).alias("text")
    return df.select(values).where(F.col("text").isNotNull()).distinct()


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept fact rows without ids (the same rows fact_dim writes)."""
    rows = landed.bind_job_columns(_rows(spark, data_dir))
    return fact.clean_rows(rows.where(fact.has_delay_groups()))


# ---------------------------------------------------------------- the seven tables

def fact_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written fact table: every landed row numbered in landing order, cleaned, then filtered."""
    path = f"{sinks.shared_work_dir(spark, 'fact')}/fact_dim.parquet"
    return sinks.sink_parquet(fact.fact_dim(_rows(spark, data_dir)), path)


FACT_DIM_SQL = S.FACT_ROWS


def airline_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier dimension from dictionary lines 10-19."""
    return dimensions.airline_dim(spark, _lines(spark, data_dir))


AIRLINE_DIM_SQL = f"""
SELECT {S.CLEAN_FIELD.format("split_part(line, ':', 1)")} AS c_airline,
       {S.CLEAN_FIELD.format("split_part(line, ':', 2)")} AS airline_name
FROM dictionary_lines WHERE line_no BETWEEN 10 AND 19
"""


def cancel_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation dimension from dictionary line 49, plus ('O', 'Non-cancel')."""
    return dimensions.cancel_dim(spark, _lines(spark, data_dir))


CANCEL_DIM_SQL = f"""
WITH items AS (
  SELECT unnest(string_split(regexp_extract(line, '[(]([^)]+)', 1), ',')) AS item
  FROM dictionary_lines WHERE line_no = 49)
SELECT {S.CLEAN_FIELD.format("split_part(item, ':', 1)")} AS c_cancel,
       {S.CLEAN_FIELD.format("split_part(item, ':', 2)")} AS cancel_des
FROM items
UNION ALL SELECT 'O', 'Non-cancel'
"""


def port_loc_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport dimension: distinct origin triples, city cut at its first comma."""
    return dimensions.port_loc_dim(_rows(spark, data_dir))


PORT_LOC_DIM_SQL = """
SELECT ORIGIN AS origin, split_part(ORIGIN_CITY_NAME, ',', 1) AS origin_city_name,
       ORIGIN_STATE_ABR AS origin_state_abr
FROM (SELECT DISTINCT ORIGIN, ORIGIN_CITY_NAME, ORIGIN_STATE_ABR FROM ontime_rows) t
"""


def states_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """State dimension: distinct origin state code and name pairs."""
    return dimensions.states_dim(_rows(spark, data_dir))


STATES_DIM_SQL = """
SELECT DISTINCT ORIGIN_STATE_ABR AS origin_state_abr, ORIGIN_STATE_NM AS origin_state_nm
FROM ontime_rows
"""


def dist_group_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated distance bands 0..25; the landed rows do not change them."""
    return dimensions.dist_group_dim(spark)


DIST_GROUP_DIM_SQL = """
SELECT CAST(i AS BIGINT) AS distance_group,
       CAST(i * 250 AS VARCHAR) || ' <= distance < ' || CAST((i + 1) * 250 AS VARCHAR)
         AS distance_range_in_miles
FROM range(0, 26) t(i)
"""


def delay_group_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated delay bands -1..187; the landed rows do not change them."""
    return dimensions.delay_group_dim(spark)


DELAY_GROUP_DIM_SQL = """
SELECT CAST(i AS BIGINT) AS delay_group,
       CASE WHEN i = -1 THEN 'Early' WHEN i = 0 THEN 'On Time'
            ELSE CAST(i * 15 AS VARCHAR) || ' <= delay time < ' || CAST((i + 1) * 15 AS VARCHAR)
       END AS delay_time_range_in_min
FROM range(-1, 188) t(i)
"""


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven tables to a fresh shared location; report their row counts."""
    output = sinks.shared_work_dir(spark, "star-schema")
    return star_schema.build_star_schema(spark, _rows(spark, data_dir),
                                         _lines(spark, data_dir), output)


BUILD_STAR_SCHEMA_SQL = f"""
SELECT 'airline_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count
  FROM dictionary_lines WHERE line_no BETWEEN 10 AND 19
UNION ALL SELECT 'cancel_dim', CAST(count(*) + 1 AS BIGINT) FROM (
  SELECT unnest(string_split(regexp_extract(line, '[(]([^)]+)', 1), ','))
  FROM dictionary_lines WHERE line_no = 49) t
UNION ALL SELECT 'port_loc_dim', CAST(count(*) AS BIGINT)
  FROM (SELECT DISTINCT ORIGIN, ORIGIN_CITY_NAME, ORIGIN_STATE_ABR FROM ontime_rows) t
UNION ALL SELECT 'dist_group_dim', CAST(26 AS BIGINT)
UNION ALL SELECT 'states_dim', CAST(count(*) AS BIGINT)
  FROM (SELECT DISTINCT ORIGIN_STATE_ABR, ORIGIN_STATE_NM FROM ontime_rows) t
UNION ALL SELECT 'delay_group_dim', CAST(189 AS BIGINT)
UNION ALL SELECT 'fact_dim', CAST(count(*) AS BIGINT) FROM ({S.FACT_ROWS}) f
"""


# ---------------------------------------------------------------- sources and sinks

def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen job fields of every landed row, bound by name, as stored text."""
    return landed.bind_job_columns(_rows(spark, data_dir))


SCAN_CSV_SQL = """
SELECT FL_DATE, MKT_UNIQUE_CARRIER, MKT_CARRIER_FL_NUM, ORIGIN, ORIGIN_CITY_NAME,
  ORIGIN_STATE_ABR, ORIGIN_STATE_NM, DEST, CRS_DEP_TIME, DEP_TIME, DEP_DELAY_GROUP,
  CRS_ARR_TIME, ARR_TIME, ARR_DELAY_GROUP, CANCELLATION_CODE, DISTANCE, src_file, src_line
FROM ontime_rows
"""


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary lines with one trailing carriage return removed."""
    return dictionary.normalise_lines(_lines(spark, data_dir))


SCAN_TEXT_LINES_SQL = """
SELECT CAST(line_no AS INTEGER) AS line_no, regexp_replace(line, '\\r$', '') AS line
FROM dictionary_lines
"""


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal not-cancelled member of the cancellation dimension."""
    return generated.inline_table(spark, [dimensions.NOT_CANCELLED_MEMBER],
                                  ["c_cancel", "cancel_des"])


INLINE_TABLE_SQL = "SELECT 'O' AS c_cancel, 'Non-cancel' AS cancel_des"


def generate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers -1..187, the delay groups of the delay dimension."""
    return generated.generate_range(spark, *dimensions.DELAY_GROUPS)


GENERATE_RANGE_SQL = "SELECT CAST(i AS BIGINT) AS id FROM range(-1, 188) t(i)"


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table written to a fresh shared location and read back."""
    path = sinks.shared_work_dir(spark, "sink") + "/fact_dim.parquet"
    return sinks.sink_parquet(fact.fact_dim(_rows(spark, data_dir)), path)


SINK_PARQUET_SQL = S.FACT_ROWS


# ---------------------------------------------------------------- column operators

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four columns picked ignoring case, named as requested."""
    return colops.project_columns(_rows(spark, data_dir),
                                  ["Origin", "dest", "Fl_Date", "mkt_unique_carrier"])


PROJECT_COLUMNS_SQL = """
SELECT ORIGIN AS Origin, DEST AS dest, FL_DATE AS Fl_Date, MKT_UNIQUE_CARRIER AS mkt_unique_carrier
FROM ontime_rows
"""


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed column with a lower-case name."""
    return colops.lowercase_columns(_rows(spark, data_dir))


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with MKT_UNIQUE_CARRIER renamed c_airline."""
    return colops.rename_column(_rows(spark, data_dir), "MKT_UNIQUE_CARRIER", "c_airline")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with DEP_TIME replaced by the DEP_time clock and Flight_date added."""
    return colops.derive_columns(_rows(spark, data_dir), {
        "DEP_time": fn.actual_clock(F.col("DEP_TIME")),
        "Flight_date": fn.parse_us_date(F.col("FL_DATE")),
    })


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows without CANCELLATION_CODE and MKT_CARRIER_FL_NUM."""
    return colops.drop_columns(_rows(spark, data_dir),
                               ["CANCELLATION_CODE", "MKT_CARRIER_FL_NUM"])


LOWERCASE_COLUMNS_SQL = "SELECT * FROM ontime_rows"
RENAME_COLUMN_SQL = "SELECT * RENAME (MKT_UNIQUE_CARRIER AS c_airline) FROM ontime_rows"
DROP_COLUMNS_SQL = "SELECT * EXCLUDE (CANCELLATION_CODE, MKT_CARRIER_FL_NUM) FROM ontime_rows"
DERIVE_COLUMNS_SQL = f"""
SELECT * EXCLUDE (DEP_TIME), {S.fill(S.ACTUAL_CLOCK, 'DEP_TIME')} AS DEP_time,
       {S.fill(S.US_DATE, 'FL_DATE')} AS Flight_date
FROM ontime_rows
"""


# ---------------------------------------------------------------- row operators

def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose two delay groups both read as integers, repeats kept."""
    rows = _rows(spark, data_dir).select(
        "src_file", "src_line",
        fn.lenient_int(F.col("DEP_DELAY_GROUP")).alias("DEP_delay_group"),
        fn.lenient_int(F.col("ARR_DELAY_GROUP")).alias("ARR_delay_group"))
    return rowops.drop_null_rows(rows, ["DEP_delay_group", "ARR_delay_group"])


DROP_NULL_ROWS_SQL = f"""
SELECT * FROM (
  SELECT src_file, src_line, {S.fill(S.LENIENT_INT, 'DEP_DELAY_GROUP')} AS DEP_delay_group,
         {S.fill(S.LENIENT_INT, 'ARR_DELAY_GROUP')} AS ARR_delay_group FROM ontime_rows) t
WHERE DEP_delay_group IS NOT NULL AND ARR_delay_group IS NOT NULL
"""


def default_if_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's cancellation code, 'O' when missing."""
    return _rows(spark, data_dir).select(
        "src_file", "src_line",
        rowops.default_if_null(F.col("CANCELLATION_CODE"), fact.NOT_CANCELLED)
        .alias("C_cancellation"))


DEFAULT_IF_NULL_SQL = """
SELECT src_file, src_line, coalesce(CANCELLATION_CODE, 'O') AS C_cancellation FROM ontime_rows
"""


def select_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten carrier lines of the dictionary, unchanged."""
    return dictionary.select_lines(_lines(spark, data_dir), *dimensions.CARRIER_LINES)


SELECT_LINES_SQL = "SELECT line_no, line FROM dictionary_lines WHERE line_no >= 10 AND line_no < 20"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct origin attribute tuples; NULLs compare equal."""
    return rowops.distinct_rows(_rows(spark, data_dir), [
        "ORIGIN", "ORIGIN_CITY_NAME", "ORIGIN_STATE_ABR", "ORIGIN_STATE_NM"])


DISTINCT_ROWS_SQL = """
SELECT DISTINCT ORIGIN, ORIGIN_CITY_NAME, ORIGIN_STATE_ABR, ORIGIN_STATE_NM FROM ontime_rows
"""


def sequential_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row numbered 0..N-1 in (src_file, src_line) order."""
    rows = _rows(spark, data_dir).select("src_file", "src_line")
    numbered = sequential_ids(rows, ["src_file", "src_line"], id_col="row_id")
    return numbered.select("row_id", "src_file", "src_line")


SEQUENTIAL_ROW_ID_SQL = """
SELECT CAST(row_number() OVER (ORDER BY src_file, src_line) - 1 AS BIGINT) AS row_id,
       src_file, src_line
FROM ontime_rows
"""


def append_default_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed cancellation codes plus the appended ('O', 'Non-cancel') row."""
    codes = (_rows(spark, data_dir).where(F.col("CANCELLATION_CODE").isNotNull())
             .select(F.col("CANCELLATION_CODE").alias("c_cancel")).distinct()
             .select("c_cancel", F.lit(None).cast("string").alias("cancel_des")))
    member = generated.inline_table(spark, [dimensions.NOT_CANCELLED_MEMBER],
                                    ["c_cancel", "cancel_des"])
    return rowops.append_default_member(codes, member)


APPEND_DEFAULT_MEMBER_SQL = """
SELECT DISTINCT CANCELLATION_CODE AS c_cancel, CAST(NULL AS VARCHAR) AS cancel_des
FROM ontime_rows WHERE CANCELLATION_CODE IS NOT NULL
UNION ALL SELECT 'O', 'Non-cancel'
"""


# ---------------------------------------------------------------- dictionary text functions

def split_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items of the cancellation line's parenthesised list, one row each."""
    return dimensions.cancellation_items(spark, _lines(spark, data_dir))


SPLIT_TO_ROWS_SQL = """
SELECT CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS item_no, unnest(parts) AS item
FROM (SELECT string_split(regexp_extract(line, '[(]([^)]+)', 1), ',') AS parts
      FROM dictionary_lines WHERE line_no = 49) t
"""


def split_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value of every dictionary line holding a colon."""
    key, value, has_sep = fn.split_key_value(F.col("line"))
    return (_lines(spark, data_dir).where(has_sep)
            .select("line_no", key.alias("key"), value.alias("value")))


SPLIT_KEY_VALUE_SQL = f"""
SELECT line_no, {S.CLEAN_FIELD.format("split_part(line, ':', 1)")} AS key,
       {S.CLEAN_FIELD.format("split_part(line, ':', 2)")} AS value
FROM dictionary_lines WHERE contains(line, ':')
"""


def extract_parenthesized(spark: SparkSession, data_dir: str) -> DataFrame:
    """First parenthesised text of every dictionary line, NULL when none."""
    return _lines(spark, data_dir).select(
        "line_no", fn.extract_parenthesized(F.col("line")).alias("inner"))


EXTRACT_PARENTHESIZED_SQL = """
SELECT line_no, nullif(regexp_extract(line, '[(]([^)]+)', 1), '') AS inner
FROM dictionary_lines
"""


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary line without leading and trailing white space."""
    return _lines(spark, data_dir).select(
        "line_no", fn.strip_whitespace(F.col("line")).alias("stripped"))


STRIP_WHITESPACE_SQL = f"""
SELECT line_no, {S.STRIP_WS.format('line')} AS stripped FROM dictionary_lines
"""


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary line with all apostrophes deleted."""
    return _lines(spark, data_dir).select(
        "line_no", fn.strip_quotes(F.col("line")).alias("unquoted"))


STRIP_QUOTES_SQL = "SELECT line_no, replace(line, '''', '') AS unquoted FROM dictionary_lines"


# ---------------------------------------------------------------- scalar functions over landed text

def parse_us_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct flight-date text with its date; malformed text fails the query."""
    texts = _rows(spark, data_dir).select(F.col("FL_DATE").alias("fl_date_text")).distinct()
    return texts.select("fl_date_text", fn.parse_us_date(F.col("fl_date_text")).alias("flight_date"))


PARSE_US_DATE_SQL = f"""
SELECT DISTINCT FL_DATE AS fl_date_text, {S.fill(S.US_DATE, 'FL_DATE')} AS flight_date
FROM ontime_rows
"""


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct numeric text of the delay, group, flight number and distance fields."""
    texts = _distinct_texts(_rows(spark, data_dir), [
        "DEP_DELAY", "ARR_DELAY", "DEP_DELAY_GROUP", "ARR_DELAY_GROUP",
        "MKT_CARRIER_FL_NUM", "DISTANCE"])
    return texts.select("text", fn.lenient_int(F.col("text")).alias("value"))


LENIENT_INT_SQL = f"""
SELECT text, {S.fill(S.LENIENT_INT, 'text')} AS value FROM (
  SELECT DISTINCT unnest([DEP_DELAY, ARR_DELAY, DEP_DELAY_GROUP, ARR_DELAY_GROUP,
                          MKT_CARRIER_FL_NUM, DISTANCE]) AS text FROM ontime_rows) t
WHERE text IS NOT NULL
"""


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct clock text padded or cut to 4 and 6 characters."""
    texts = _distinct_texts(_rows(spark, data_dir),
                            ["CRS_DEP_TIME", "CRS_ARR_TIME", "DEP_TIME", "ARR_TIME"])
    return texts.select("text", fn.zero_pad(F.col("text"), 4).alias("pad4"),
                        fn.zero_pad(F.col("text"), 6).alias("pad6"))


ZERO_PAD_SQL = """
SELECT text, lpad(text, 4, '0') AS pad4, lpad(text, 6, '0') AS pad6 FROM (
  SELECT DISTINCT unnest([CRS_DEP_TIME, CRS_ARR_TIME, DEP_TIME, ARR_TIME]) AS text
  FROM ontime_rows) t
WHERE text IS NOT NULL
"""


def scheduled_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct scheduled clock text as 'hh:mm', NULL when invalid."""
    texts = _distinct_texts(_rows(spark, data_dir), ["CRS_DEP_TIME", "CRS_ARR_TIME"])
    return texts.select("text", fn.scheduled_clock(F.col("text")).alias("clock"))


SCHEDULED_CLOCK_SQL = f"""
SELECT text, {S.fill(S.SCHEDULED_CLOCK, 'text')} AS clock FROM (
  SELECT DISTINCT unnest([CRS_DEP_TIME, CRS_ARR_TIME]) AS text FROM ontime_rows) t
WHERE text IS NOT NULL
"""


def actual_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct actual clock text as 'hh:mm', NULL unless shaped hhmm.0."""
    texts = _distinct_texts(_rows(spark, data_dir), ["DEP_TIME", "ARR_TIME"])
    return texts.select("text", fn.actual_clock(F.col("text")).alias("clock"))


ACTUAL_CLOCK_SQL = f"""
SELECT text, {S.fill(S.ACTUAL_CLOCK, 'text')} AS clock FROM (
  SELECT DISTINCT unnest([DEP_TIME, ARR_TIME]) AS text FROM ontime_rows) t
WHERE text IS NOT NULL
"""


def fixed_width_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct distance text with its miles and 250-mile group."""
    texts = _distinct_texts(_rows(spark, data_dir), ["DISTANCE"])
    return texts.select("text", fn.lenient_int(F.col("text")).alias("miles"),
                        fn.fixed_width_bucket(F.col("text"), fact.DISTANCE_GROUP_MILES)
                        .alias("distance_group"))


FIXED_WIDTH_BUCKET_SQL = f"""
SELECT text, {S.fill(S.LENIENT_INT, 'text')} AS miles,
       {S.fill(S.DISTANCE_GROUP, 'text')} AS distance_group
FROM (SELECT DISTINCT DISTANCE AS text FROM ontime_rows WHERE DISTANCE IS NOT NULL) t
"""


def first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct city-name text cut at its first comma, untrimmed."""
    texts = _distinct_texts(_rows(spark, data_dir), ["ORIGIN_CITY_NAME", "DEST_CITY_NAME"])
    return texts.select("text", fn.first_token(F.col("text")).alias("city"))


FIRST_TOKEN_SQL = """
SELECT text, split_part(text, ',', 1) AS city FROM (
  SELECT DISTINCT unnest([ORIGIN_CITY_NAME, DEST_CITY_NAME]) AS text FROM ontime_rows) t
WHERE text IS NOT NULL
"""


def range_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mile-range label of every distance group found in the fact rows."""
    groups = (fact_rows(spark, data_dir).select(F.col("Distance_group").alias("distance_group"))
              .where(F.col("distance_group").isNotNull()).distinct())
    return groups.select("distance_group", fn.distance_label(F.col("distance_group")).alias("label"))


RANGE_LABEL_SQL = f"""
SELECT Distance_group AS distance_group,
       CAST(Distance_group * 250 AS VARCHAR) || ' <= distance < '
         || CAST((Distance_group + 1) * 250 AS VARCHAR) AS label
FROM (SELECT DISTINCT Distance_group FROM ({S.FACT_ROWS}) f
      WHERE Distance_group IS NOT NULL) g
"""


def override_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every delay group found in the landed rows."""
    rows = _rows(spark, data_dir)
    groups = F.explode(F.array(fn.lenient_int(F.col("DEP_DELAY_GROUP")).cast("bigint"),
                               fn.lenient_int(F.col("ARR_DELAY_GROUP")).cast("bigint")))
    found = (rows.select(groups.alias("delay_group"))
             .where(F.col("delay_group").isNotNull()).distinct())
    return found.select("delay_group", fn.delay_label(F.col("delay_group")).alias("label"))


OVERRIDE_LABELS_SQL = f"""
SELECT delay_group,
  CASE WHEN delay_group = -1 THEN 'Early' WHEN delay_group = 0 THEN 'On Time'
       ELSE CAST(delay_group * 15 AS VARCHAR) || ' <= delay time < '
            || CAST((delay_group + 1) * 15 AS VARCHAR) END AS label
FROM (SELECT DISTINCT CAST(unnest([{S.fill(S.LENIENT_INT, 'DEP_DELAY_GROUP')},
                                   {S.fill(S.LENIENT_INT, 'ARR_DELAY_GROUP')}]) AS BIGINT)
        AS delay_group FROM ontime_rows) g
WHERE delay_group IS NOT NULL
"""
