"""Streaming jobs fed in several steps, stopped in between, against the same rows in one piece."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from runway.plans.current import current_flights
from runway.plans.fact import CLEAN_COLUMNS, clean_rows, has_delay_groups
from runway.queries import streams
from runway.sources.landed import read_landed_rows
from runway.streaming import cancellations, departures, lines
from tests.oracle import rows_of_spark


@pytest.fixture
def work(scratch_dir):
    return os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex}")


def in_steps(spark, rows, steps, work, job):
    """Land the files of each step, then run the job from its checkpoint."""
    for names in steps:
        rows.where(F.col("src_file").isin(names)).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        job(lines.read_landed_stream(spark, f"{work}/landing", rows.schema), f"{work}/out", f"{work}/checkpoint")
    return f"{work}/out"


def arrival_order(rows):
    files = rows.groupBy("src_file").agg(F.min("loaded_at").alias("first")).orderBy("first", "src_file")
    return [r["src_file"] for r in files.collect()]


def test_lines_of_old_files_and_repeated_deliveries(spark, small_dir, work):
    rows = read_landed_rows(spark, small_dir)
    files = arrival_order(rows)
    # The oldest files land last, together with files delivered before.
    out = in_steps(spark, rows, [files[4:], files[:6]], work, lines.append_lines)
    got = spark.read.parquet(out).select(*rows.columns)
    assert rows_of_spark(got) == rows_of_spark(rows.dropDuplicates(["src_file", "src_line"]))


def test_fact_rows(spark, small_dir):
    rows = read_landed_rows(spark, small_dir).where(has_delay_groups()).dropDuplicates(["src_file", "src_line"])
    want = clean_rows(rows, keep=["src_file", "src_line"]).select("src_file", "src_line", *CLEAN_COLUMNS)
    assert rows_of_spark(streams.stream_fact_rows(spark, small_dir)) == rows_of_spark(want)


def expected_departures(rows):
    """Hourly counts and late rows by a plain loop over the files."""
    timed = clean_rows(rows.dropDuplicates(["src_file", "src_line"]), keep=["src_file", "src_line"],
                       strict_date=False).withColumn(
        "at", departures.event_time(F.col("Flight_date"), F.col("CRS_DEP_time"))).where("at IS NOT NULL").collect()
    counts, late, latest = Counter(), set(), None
    for name in arrival_order(rows):
        own = [r for r in timed if r["src_file"] == name]
        for r in own:
            if latest and r["at"] < latest - dt.timedelta(days=7):
                late.add((name, r["src_line"], r["at"], latest - dt.timedelta(days=7)))
            else:
                counts[r["Origin"], r["at"].replace(minute=0)] += 1
        latest = max([r["at"] for r in own] + ([latest] if latest else []), default=None)
    return counts, late, latest


def test_hourly_departures_in_one_and_in_many_steps(spark, small_dir, work):
    rows = read_landed_rows(spark, small_dir)
    counts, late, latest = expected_departures(rows)
    assert late
    files = arrival_order(rows)
    stepwise = in_steps(spark, rows, [files[:3], files[3:4], files[4:]], work, departures.count_departures)
    for out in [stepwise, streams._count_departures(spark, small_dir)]:
        got = departures.hourly_departures(spark, out).collect()
        assert len(got) == len(counts)
        assert {(r["origin"], r["window_start"]): r["departures"] for r in got} == counts
        assert {tuple(r) for r in departures.late_rows(spark, out).collect()} == late
        final = {(r[0], r[1]) for r in departures.hourly_departures(spark, out, only_final=True).collect()}
        assert final == {k for k in counts if k[1] + dt.timedelta(days=7, hours=1) <= latest}


def test_daily_cancellations_follow_restatements(spark, small_dir, work):
    rows = read_landed_rows(spark, small_dir)
    files = arrival_order(rows)
    want = rows_of_spark(current_flights(rows).groupBy("Flight_date", "C_airline").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("C_cancellation") != "O").alias("cancelled"))
        .withColumn("cancel_rate", F.col("cancelled") / F.col("flights")))
    # The middle files land last, so that older versions come after newer ones.
    steps = [files[:3], files[6:], files[3:6]]
    out = in_steps(spark, rows, steps, work, cancellations.count_cancellations)
    assert rows_of_spark(cancellations.daily_cancellations(spark, out)) == want
    assert rows_of_spark(streams.stream_daily_cancellations_by_carrier(spark, small_dir)) == want
