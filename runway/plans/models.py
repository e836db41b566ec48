"""Learning jobs over current flights, built on Spark ML.

Features are schedule attributes only (carrier, airports, clock hours, day of
week, distance band) plus, for the cancellation model, trailing cancellation
rates computed from earlier days with windows over daily aggregates. Models
train on flights before a cut-off date and score the later ones, so no
scored flight is seen in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.functions.clocks import clock_hour
from runway.plans.fact import NOT_CANCELLED
from runway.sources.sinks import checkpoint_dir, sink_parquet

# Flights before this date train the models; flights on or after it are scored.
TRAIN_CUTOFF = "2020-05-01"
KEY = ["Flight_date", "C_airline", "Flight_num", "Origin"]
_CATEGORIES = ["C_airline", "Origin", "Dest", "dep_hour", "arr_hour", "weekday", "dist_band"]


def schedule_features(flights: DataFrame) -> DataFrame:
    """Schedule attributes as categorical columns (text), known before departure."""
    return flights.select(
        "*",
        F.coalesce(clock_hour(F.col("CRS_DEP_time")).cast("string"), F.lit("na")).alias("dep_hour"),
        F.coalesce(clock_hour(F.col("CRS_ARR_time")).cast("string"), F.lit("na")).alias("arr_hour"),
        F.dayofweek("Flight_date").cast("string").alias("weekday"),
        F.coalesce(F.col("Distance_group").cast("string"), F.lit("na")).alias("dist_band"))


def _pipeline(numeric: list[str], label: str) -> Pipeline:
    indexer = StringIndexer(inputCols=_CATEGORIES, outputCols=[f"{c}_ix" for c in _CATEGORIES],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in _CATEGORIES],
                            outputCols=[f"{c}_oh" for c in _CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in _CATEGORIES] + numeric,
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def _train_and_score(data: DataFrame, numeric: list[str], label: str,
                     cutoff: str) -> DataFrame:
    # Fitting reads the features several times, so the merge behind them is stored once.
    checkpoint_dir(data.sparkSession)
    columns = dict.fromkeys([*KEY, *_CATEGORIES, *numeric, label])
    data = data.select(*columns).checkpoint()
    before = F.col("Flight_date") < F.lit(cutoff).cast("date")
    train, test = data.where(before), data.where(~before)
    fitted = _pipeline(numeric, label).fit(train)
    return fitted.transform(test).withColumn(
        "probability", vector_to_array(F.col("probability"))[1])


def arrival_delay_classifier(current: DataFrame, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Score flights from the cut-off on: probability of arriving 15+ minutes late."""
    arrived = current.where(F.col("ARR_delay_group").isNotNull()).withColumn(
        "label", (F.col("ARR_delay_group") >= 1).cast("int"))
    scored = _train_and_score(schedule_features(arrived), [], "label", cutoff)
    return scored.select(*KEY, "label", "probability")


def area_under_roc(scored: DataFrame, label: str = "label",
                   score: str = "probability") -> float:
    """Area under the ROC curve of ``score`` against ``label``."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                            F.col(label).cast("double").alias(label)))


def store_scores(scored: DataFrame, folder: str) -> DataFrame:
    """Write ``scores.parquet`` and, beside it, ``report.parquet`` with their number
    and the area under the ROC curve; return the scores read back."""
    scores = sink_parquet(scored, f"{folder}/scores.parquet")
    sink_parquet(scores.agg(F.count(F.lit(1)).alias("scored_flights"))
                 .withColumn("area_under_roc", F.lit(area_under_roc(scores))), f"{folder}/report.parquet")
    return scores


def _trailing_rate(flights: DataFrame, by: str, days: int, name: str) -> DataFrame:
    """Cancellation rate of ``by`` over the ``days`` days before each date (excluded)."""
    daily = flights.groupBy(by, "Flight_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("C_cancellation") != NOT_CANCELLED, True)).alias("_c"))
    w = Window.partitionBy(by).orderBy(F.unix_date("Flight_date")).rangeBetween(-days, -1)
    return daily.select(by, "Flight_date",
                        F.coalesce(F.sum("_c").over(w) / F.sum("_n").over(w), F.lit(0.0))
                        .alias(name))


def cancellation_risk_model(current: DataFrame, cutoff: str = TRAIN_CUTOFF,
                            days: int = 7) -> DataFrame:
    """Per-flight cancellation risk from schedule and recent cancellations.

    Recent history is the cancellation rate of the flight's origin and of
    its carrier over the ``days`` days before its date. Output: the flight
    key, ``cancelled`` (1 when cancelled) and ``risk``, the predicted
    probability, for flights from the cut-off on.
    """
    flights = current.withColumn(
        "cancelled", (F.col("C_cancellation") != NOT_CANCELLED).cast("int"))
    origin_rate = _trailing_rate(flights, "Origin", days, "origin_recent_rate")
    carrier_rate = _trailing_rate(flights, "C_airline", days, "carrier_recent_rate")
    data = (flights.join(origin_rate, ["Origin", "Flight_date"], "left")
            .join(carrier_rate, ["C_airline", "Flight_date"], "left")
            .fillna(0.0, ["origin_recent_rate", "carrier_recent_rate"]))
    scored = _train_and_score(schedule_features(data),
                              ["origin_recent_rate", "carrier_recent_rate"], "cancelled", cutoff)
    return scored.select(*KEY, "cancelled", F.col("probability").alias("risk"))


def airport_delay_clusters(current: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster origins by their departure delay rate per hour of day and per month.

    Each airport is described by 30 rates (24 hours, 6 months; missing cells
    take the airport's overall rate) and clustered with k-means.
    """
    # Fitting reads the profiles several times, so the flights are counted once and the counts stored.
    checkpoint_dir(current.sparkSession)
    dep = (current.where(F.col("DEP_delay_group").isNotNull())
           .groupBy("Origin", clock_hour(F.col("CRS_DEP_time")).alias("hour"), F.month("Flight_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("DEP_delay_group") >= 1).alias("late"))
           .checkpoint())
    rate = F.sum("late") / F.sum("flights")
    overall = dep.groupBy("Origin").agg(F.sum("flights").alias("departures"), rate.alias("delay_rate"))
    by_hour = dep.groupBy("Origin").pivot("hour", list(range(24))).agg(rate)
    by_month = dep.groupBy("Origin").pivot("month", list(range(1, 7))).agg(rate)
    hour_cols = [F.coalesce(F.col(f"`{h}`"), F.col("delay_rate")).alias(f"h{h}")
                 for h in range(24)]
    month_cols = [F.coalesce(F.col(f"`{m}`"), F.col("delay_rate")).alias(f"m{m}")
                  for m in range(1, 7)]
    profile = (overall.join(by_hour, "Origin").select("Origin", "departures", "delay_rate",
                                                      *hour_cols)
               .join(by_month.select("Origin", *[F.col(f"`{m}`") for m in range(1, 7)]), "Origin")
               .select("Origin", "departures", "delay_rate", *[f"h{h}" for h in range(24)],
                       *month_cols))
    names = [f"h{h}" for h in range(24)] + [f"m{m}" for m in range(1, 7)]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(
        profile.orderBy("Origin").checkpoint())
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(
        F.col("Origin").alias("airport"), F.col("cluster").cast("int").alias("cluster"),
        "departures", "delay_rate")
