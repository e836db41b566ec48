"""DuckDB SQL fragments that restate the cleaning rules, for oracle queries.

The library's own queries are DataFrame code; these texts restate the same
rules independently in plain SQL so tests can compare the two. Each fragment
is a template over one column expression, filled with ``str.format``.
"""

# Lenient integer read: optional sign, digits, optional '.' and digits; else NULL.
LENIENT_INT = (
    "(CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+([.][0-9]*)?') "
    "THEN TRY_CAST(regexp_extract({0}, '^[+-]?[0-9]+') AS INTEGER) END)")

# Scheduled clock: pad or cut to 4 characters, valid hhmm -> 'hh:mm'.
SCHEDULED_CLOCK = (
    "(CASE WHEN regexp_full_match(lpad({0}, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]') "
    "THEN substr(lpad({0}, 4, '0'), 1, 2) || ':' || substr(lpad({0}, 4, '0'), 3, 2) END)")

# Actual clock: pad or cut to 6 characters, valid hhmm.0 -> 'hh:mm'.
ACTUAL_CLOCK = (
    "(CASE WHEN regexp_full_match(lpad({0}, 6, '0'), '([01][0-9]|2[0-3])[0-5][0-9][.]0') "
    "THEN substr(lpad({0}, 6, '0'), 1, 2) || ':' || substr(lpad({0}, 6, '0'), 3, 2) END)")

# Month/day/4-digit-year date text, padding optional; NULL when malformed.
US_DATE = (
    "(CASE WHEN regexp_full_match({0}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN TRY_CAST(make_date(TRY_CAST(split_part({0}, '/', 3) AS INTEGER), "
    "TRY_CAST(split_part({0}, '/', 1) AS INTEGER), "
    "TRY_CAST(split_part({0}, '/', 2) AS INTEGER)) AS DATE) END)")

# Distance group: floor(miles / 250) as bigint.
DISTANCE_GROUP = "CAST(floor(" + LENIENT_INT + " / 250.0) AS BIGINT)"

# Edge white space of dictionary text (Unicode White_Space and 0x1C-0x1F),
# braces doubled because the pattern lives inside a format template.
_WS = ("[\\s\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}"
       "\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]")
STRIP_WS = "regexp_replace({0}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
CLEAN_FIELD = STRIP_WS.replace("{0}", "replace({0}, '''', '')")


def fill(template: str, column: str) -> str:
    """Fill a one-column template."""
    return template.format(column)


# Every landed row with the cleaned fact columns (no id, no filter). Raw
# columns whose names differ from a cleaned one only by case are left out.
CLEANED_ROWS = f"""
SELECT * EXCLUDE (CRS_ARR_TIME, CRS_DEP_TIME, DEP_TIME, ARR_TIME, DEP_DELAY_GROUP,
                  ARR_DELAY_GROUP, ORIGIN, DEST),
  {fill(US_DATE, 'FL_DATE')} AS Flight_date,
  MKT_UNIQUE_CARRIER AS C_airline,
  {fill(LENIENT_INT, 'MKT_CARRIER_FL_NUM')} AS Flight_num,
  {fill(SCHEDULED_CLOCK, 'CRS_ARR_TIME')} AS CRS_ARR_time,
  {fill(SCHEDULED_CLOCK, 'CRS_DEP_TIME')} AS CRS_DEP_time,
  {fill(ACTUAL_CLOCK, 'DEP_TIME')} AS DEP_time,
  {fill(ACTUAL_CLOCK, 'ARR_TIME')} AS ARR_time,
  {fill(LENIENT_INT, 'DEP_DELAY_GROUP')} AS DEP_delay_group,
  {fill(LENIENT_INT, 'ARR_DELAY_GROUP')} AS ARR_delay_group,
  ORIGIN AS Origin,
  DEST AS Dest,
  coalesce(CANCELLATION_CODE, 'O') AS C_cancellation,
  {fill(DISTANCE_GROUP, 'DISTANCE')} AS Distance_group
FROM ontime_rows
"""

# The fact table: ids in (src_file, src_line) order over all rows, then the filter.
FACT_ROWS = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY src_file, src_line) - 1 AS BIGINT) AS flight_id,
    Flight_date, C_airline, Flight_num, CRS_ARR_time, CRS_DEP_time, DEP_time, ARR_time,
    DEP_delay_group, ARR_delay_group, Origin, Dest, C_cancellation, Distance_group
  FROM ({CLEANED_ROWS}) c) f
WHERE DEP_delay_group IS NOT NULL AND ARR_delay_group IS NOT NULL
"""

# Current flights: the latest landed version of every flight key, with the
# winning row's raw columns and the number of distinct landed lines per key.
CURRENT_FLIGHTS = f"""
SELECT r.* EXCLUDE (rn), v.versions FROM (
  SELECT *, row_number() OVER (PARTITION BY Flight_date, C_airline, Flight_num, Origin
                               ORDER BY loaded_at DESC, src_file DESC, src_line DESC) AS rn
  FROM ({CLEANED_ROWS}) c
  WHERE Flight_date IS NOT NULL AND C_airline IS NOT NULL AND Flight_num IS NOT NULL
    AND Origin IS NOT NULL) r
JOIN (
  SELECT Flight_date, C_airline, Flight_num, Origin,
         count(DISTINCT (src_file, src_line)) AS versions
  FROM ({CLEANED_ROWS}) c
  WHERE Flight_date IS NOT NULL AND C_airline IS NOT NULL AND Flight_num IS NOT NULL
    AND Origin IS NOT NULL
  GROUP BY ALL) v USING (Flight_date, C_airline, Flight_num, Origin)
WHERE rn = 1
"""
