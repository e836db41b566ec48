"""Stored tables that are updated file by file, against plain Python over the same rows."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from runway.plans import merges, monthly_flights
from runway.plans.airport_history import merge_airport_history
from runway.plans.current import CURRENT_COLUMNS, FLIGHT_KEY, current_flights
from runway.plans.fact import clean_rows
from runway.sources import csv_lines
from runway.sources.landed import read_landed_rows, read_table

KEY = slice(0, len(FLIGHT_KEY))


def by_key(flights) -> dict[tuple, tuple]:
    rows = flights.select(*FLIGHT_KEY, *[c for c in CURRENT_COLUMNS if c not in FLIGHT_KEY]).collect()
    return {tuple(r)[KEY]: tuple(r) for r in rows}


def month_files(state: str, run: int) -> set[str]:
    return {os.path.basename(p) for p in glob.glob(f"{state}/flights/run={run}/month_start=*")}


def test_files_are_merged_into_their_months(spark, small_dir, tmp_path):
    state, lines = str(tmp_path), read_table(spark, small_dir, "raw_csv_lines")
    landed = read_landed_rows(spark, small_dir)
    assert monthly_flights.store_by_month(spark, landed, state) == 1
    want, report = by_key(current_flights(landed)), set()
    names = sorted(r[0] for r in lines.select("src_file").distinct().collect())
    # A late correction and the month before it, in that order.
    names = [names[3], names[2]]
    for run, name in enumerate(names, 2):
        rows = csv_lines.flight_rows(lines.where(F.col("src_file") == name)).withColumn(
            "loaded_at", F.lit(None).cast("timestamp"))
        cleaned = clean_rows(rows, keep=["src_file", "loaded_at", "src_line"]).orderBy("src_line")
        own = {}
        for r in cleaned.collect():
            if None not in [r[c] for c in FLIGHT_KEY]:
                values = [r[c] for c in [*FLIGHT_KEY, *CURRENT_COLUMNS[:-1]] if c not in FLIGHT_KEY]
                key = tuple(r[c] for c in FLIGHT_KEY)
                own[key] = (*key, *values, own.get(key, [0])[-1] + 1)
        added = {key for key in own if key not in want}
        for key, row in own.items():
            want[key] = (*row[:-1], row[-1] + (0 if key in added else want[key][-1]))
        months = {key[0].replace(day=1) for key in own}
        report |= {(run, name, m, sum(k[0].replace(day=1) == m for k in added),
                    sum(k[0].replace(day=1) == m for k in own if k not in added),
                    sum(k[0].replace(day=1) == m for k in want)) for m in months}
        assert monthly_flights.load_file(spark, rows, name, state) == run
        # Only the file's months are written.
        assert month_files(state, run) == {f"month_start={m}" for m in months} != month_files(state, 1)
        assert monthly_flights.load_file(spark, rows, name, state) == 0
    assert by_key(monthly_flights.stored_flights(spark, state)) == want
    assert {tuple(r) for r in monthly_flights.load_report(spark, state).where("run > 1").collect()} == report


def made_up_rows(spark, **changes):
    """One landed row, made up for the test."""
    fields = {"FL_DATE": "2/1/2020", "MKT_UNIQUE_CARRIER": "AA", "MKT_CARRIER_FL_NUM": "1", "ORIGIN": "AAA",
              "ORIGIN_CITY_NAME": "Town, TX", "ORIGIN_STATE_ABR": "TX", "ORIGIN_STATE_NM": "Texas", "DEST": "BBB",
              "CRS_DEP_TIME": "900", "DEP_TIME": None, "DEP_DELAY_GROUP": None, "CRS_ARR_TIME": "1000",
              "ARR_TIME": None, "ARR_DELAY_GROUP": None, "CANCELLATION_CODE": None, "DISTANCE": "100",
              "src_file": "a.csv", "src_line": 1, "loaded_at": None} | changes
    schema = ", ".join(f"{c} {({'src_line': 'long', 'loaded_at': 'timestamp'}).get(c, 'string')}" for c in fields)
    return spark.createDataFrame([tuple(fields.values())], schema)


def test_a_failed_load_changes_nothing(spark, tmp_path):
    state = str(tmp_path)
    monthly_flights.store_by_month(spark, made_up_rows(spark), state)
    before = monthly_flights.stored_flights(spark, state).collect()
    with pytest.raises(PySparkException, match="unparseable flight date"):
        monthly_flights.load_file(spark, made_up_rows(spark, FL_DATE="2020-02-01", src_file="b.csv"), "b.csv", state)
    assert monthly_flights.stored_flights(spark, state).collect() == before
    # A file without a usable flight is remembered and changes nothing.
    nothing = made_up_rows(spark, ORIGIN=None, src_file="b.csv")
    assert [monthly_flights.load_file(spark, nothing, "b.csv", state) for _ in range(2)] == [2, 0]
    assert monthly_flights.load_file(spark, made_up_rows(spark, MKT_CARRIER_FL_NUM="2", src_file="c.csv"),
                                     "c.csv", state) == 3
    assert monthly_flights.stored_flights(spark, state).count() == 2


def test_airport_versions_do_not_depend_on_the_batches(spark, small_dir, tmp_path):
    """Spellings are changed for the test, so that versions end, return and skip files."""
    rows = read_landed_rows(spark, small_dir)
    turn = F.pmod(F.xxhash64("src_file", "ORIGIN"), F.lit(3))
    rows = rows.withColumn("ORIGIN_CITY_NAME", F.concat(F.lit(" "), turn.cast("string"), F.lit("town , X")))
    whole = merge_airport_history(rows)
    files = [r[0] for r in rows.groupBy("src_file").agg(F.min("loaded_at").alias("t")).orderBy("t", "src_file").collect()]
    for part in (files[:5], files[:5], files[5:6], files[6:]):
        merges.merge_new_files(spark, rows.where(F.col("src_file").isin(part)), str(tmp_path), merge_airport_history)
    stored = merges.stored_table(spark, str(tmp_path)).select(*whole.columns)
    assert stored.where("version > 2").count() > 5
    assert stored.count() == whole.count() and set(stored.collect()) == set(whole.collect())


def test_files_loaded_together_change_what_they_would_one_by_one(spark, tmp_path):
    together, single = str(tmp_path / "together"), str(tmp_path / "single")
    # (file, line, flight number, date), made up for the test.
    lines = [("b.csv", 1, "1", "2/1/2020"), ("b.csv", 2, "2", "2/2/2020"), ("b.csv", 3, "2", "02/02/2020"),
             ("c.csv", 1, "2", "2/2/2020"), ("c.csv", 2, "3", "3/1/2020"), ("d.csv", 1, "3", "3/1/2020"),
             ("d.csv", 2, "4", "2/9/2020")]
    columns = ["src_file", "src_line", "MKT_CARRIER_FL_NUM", "FL_DATE"]
    base = made_up_rows(spark)
    rows = (spark.createDataFrame(lines, columns).join(base.drop(*columns)).select(*base.columns)).checkpoint()
    for state in (together, single):
        monthly_flights.store_by_month(spark, base, state)
    assert [monthly_flights.load_files(spark, rows, rows.select("src_file"), together) for _ in range(2)] == [2, 0]
    assert [monthly_flights.load_file(spark, rows, f, single) for f in ("b.csv", "c.csv", "d.csv")] == [2, 3, 4]
    want = {("b.csv", "2020-02-01", 1, 1, 2), ("c.csv", "2020-02-01", 0, 1, 2), ("c.csv", "2020-03-01", 1, 0, 1),
            ("d.csv", "2020-02-01", 1, 0, 3), ("d.csv", "2020-03-01", 0, 1, 1)}
    for state in (together, single):
        report = monthly_flights.load_report(spark, state).where("run > 1").drop("run")
        assert {(r[0], str(r[1]), *r[2:]) for r in report.collect()} == want
    assert by_key(monthly_flights.stored_flights(spark, together)) == by_key(monthly_flights.stored_flights(spark, single))


def test_a_load_with_repeated_and_empty_rows(spark, tmp_path):
    """Repeated lines count once, rows without a full key not at all; other fields may be NULL."""
    state = str(tmp_path)
    monthly_flights.store_by_month(spark, made_up_rows(spark), state)
    file = {"src_file": "b.csv", "DEST": None, "CRS_DEP_TIME": None, "DISTANCE": None}
    restated = made_up_rows(spark, src_line=1, **file)
    rows = restated.union(restated).union(made_up_rows(spark, src_line=2, ORIGIN=None, **file)).union(
        made_up_rows(spark, src_line=3, MKT_CARRIER_FL_NUM="x", **file)).union(
        made_up_rows(spark, src_line=4, FL_DATE="3/1/2020", **file))
    assert monthly_flights.load_file(spark, rows, "b.csv", state) == 2
    report = monthly_flights.load_report(spark, state).where("run = 2").drop("run", "src_file").collect()
    assert {(str(r[0]), *r[1:]) for r in report} == {("2020-02-01", 0, 1, 1), ("2020-03-01", 1, 0, 1)}
    stored = monthly_flights.stored_flights(spark, state).select("Flight_date", "Dest", "src_file", "versions").collect()
    assert {(str(r[0]), *r[1:]) for r in stored} == {("2020-02-01", None, "b.csv", 2), ("2020-03-01", None, "b.csv", 1)}
