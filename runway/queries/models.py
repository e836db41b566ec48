"""Learning queries over current flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.plans import models
from runway.plans.current import current_flights
from runway.sources import landed, sinks


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_flights(landed.read_landed_rows(spark, data_dir))


def arrival_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights from May 2020 on, scored for arriving late by a model of earlier months.

    The scores are stored with a report of the area under their ROC curve.
    """
    scored = models.arrival_delay_classifier(_current(spark, data_dir))
    return models.store_scores(scored, sinks.shared_work_dir(spark, "arrival-delays"))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation risk of flights from May 2020 on, from schedule and recent history."""
    return models.cancellation_risk_model(_current(spark, data_dir))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origins grouped into clusters by their delay profile over hours and months."""
    return models.airport_delay_clusters(_current(spark, data_dir))
