"""Held-out quality of the learning queries."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from runway.plans.current import current_flights
from runway.plans.models import airport_delay_clusters, area_under_roc, store_scores
from runway.queries import models
from runway.sources.landed import read_landed_rows


@pytest.fixture(scope="module")
def current(spark, mid_dir):
    return current_flights(read_landed_rows(spark, mid_dir)).checkpoint()


def test_arrival_delay_classifier_beats_chance(spark, mid_dir, current):
    scored = models.arrival_delay_classifier(spark, mid_dir)
    later = current.where("Flight_date >= date'2020-05-01' and ARR_delay_group is not null")
    key = ["Flight_date", "C_airline", "Flight_num", "Origin"]
    assert scored.count() == later.count() > 0
    assert later.join(scored, key, "left_anti").isEmpty()
    assert scored.where("probability between 0 and 1").count() == scored.count()
    assert area_under_roc(scored) >= 0.60


def test_scores_are_stored_with_their_roc_area(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"scores-{uuid.uuid4().hex}")
    scored = spark.createDataFrame([(0, 0.1), (0, 0.6), (1, 0.5), (1, 0.9)], "label int, probability double")
    assert store_scores(scored, folder).count() == 4
    assert spark.read.parquet(f"{folder}/report.parquet").collect() == [(4, 0.75)]


def test_cancellation_risk_is_higher_for_cancelled_flights(spark, mid_dir, current):
    scored = models.cancellation_risk_model(spark, mid_dir)
    assert scored.count() == current.where("Flight_date >= date'2020-05-01'").count() > 0
    assert scored.where("risk between 0 and 1").count() == scored.count()
    risk = {r.cancelled: r.risk for r in scored.groupBy("cancelled").agg(F.avg("risk").alias("risk")).collect()}
    assert risk[1] > risk[0]


def test_airport_delay_clusters_cover_every_origin(spark, mid_dir, current):
    rows = models.airport_delay_clusters(spark, mid_dir).collect()
    origins = current.where("DEP_delay_group is not null").select("Origin").distinct().collect()
    assert sorted(r.airport for r in rows) == sorted(o.Origin for o in origins)
    assert {r["cluster"] for r in rows} == set(range(4))


def test_airport_delay_clusters_read_the_flights_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(group):
        read.add(1)
        return group

    flights = spark.range(400).select(
        F.concat(F.lit("A"), F.col("id") % 8).alias("Origin"), F.lit("09:00").alias("CRS_DEP_time"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 150).cast("int")).alias("Flight_date"),
        F.udf(seen, "int").asNondeterministic()((F.col("id") % 3).cast("int")).alias("DEP_delay_group"))
    assert airport_delay_clusters(flights).count() == 8
    assert read.value == 400
