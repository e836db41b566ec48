"""CSV files landed line by line, against Python's own CSV reader."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from runway.queries import loads
from runway.sources.csv_lines import flight_rows, split_fields
from runway.sources.landed import JOB_COLUMNS, read_table


def test_fields_of_odd_lines(spark):
    lines = ["a,b", ",a,,", '"x, y","say ""so""",""', "", '"""",2', "back\\slash, spaced "]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields(F.col("line"))).collect()
    assert [r[0] for r in got] == [next(csv.reader([x]), None) or [""] for x in lines]


def test_every_file_is_bound_by_its_own_header(spark, small_dir):
    lines = read_table(spark, small_dir, "raw_csv_lines")
    text = {(r["src_file"], r["line_no"]): next(csv.reader([r["line"]])) for r in lines.collect()}
    want = set()
    for (name, n), fields in text.items():
        if n > 1:
            own = dict(zip([c.upper() for c in text[name, 1]], fields))
            want.add((*[own[c] or None for c in JOB_COLUMNS], name, n - 1))
    got = flight_rows(lines.unionByName(lines)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    order = sorted((r["src_file"], r["src_line"]) for r in got)
    fact = loads.raw_csv_star_schema(spark, small_dir).collect()
    assert fact and all(order[r["flight_id"]] == (r["src_file"], r["src_line"]) for r in fact)


def test_a_file_without_a_needed_column_fails(spark):
    lines = spark.createDataFrame([("a.csv", 1, "FL_DATE,ORIGIN"), ("a.csv", 2, "1/1/2020,AAA")],
                                  "src_file string, line_no long, line string")
    with pytest.raises(ValueError, match="dest"):
        flight_rows(lines)
