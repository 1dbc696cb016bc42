"""Learned models of green trips: tips, durations and fare anomalies.

Training and scoring run as Spark ML pipelines (distributed L-BFGS fits with a
Huber loss, robust to the feed's extreme fares and distances); errors are
computed with DataFrame aggregates. The time split is by pickup time, so the
held-out week is strictly later than the training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import ts_literal
from farebox.plans import tables

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
SPLIT_AT = "2025-11-24"
TEST_END = "2025-12-01"
#: Zones with ids up to this one have a weight of their own; all other ids, stray ones included, share one.
LAST_ZONE_ID = 999


def _minutes() -> F.Column:
    return F.timestamp_diff("SECOND", F.col(PICKUP), F.col(DROPOFF)) / F.lit(60.0)


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = rows.where(F.col(PICKUP) < ts_literal(SPLIT_AT))
    test = rows.where((F.col(PICKUP) >= ts_literal(SPLIT_AT)) & (F.col(PICKUP) < ts_literal(TEST_END)))
    return train, test


def _huber(features: list[str], label: str, categorical: list[str] = ()) -> Pipeline:
    stages = []
    encoded = []
    if categorical:
        encoded = [f"{c}_vec" for c in categorical]
        stages.append(OneHotEncoder(inputCols=list(categorical), outputCols=encoded, handleInvalid="keep",
                                    dropLast=False))
    stages.append(VectorAssembler(inputCols=features + encoded, outputCol="features", handleInvalid="keep"))
    stages.append(LinearRegression(featuresCol="features", labelCol=label, loss="huber",
                                   maxIter=200, regParam=0.0, predictionCol="prediction"))
    return Pipeline(stages=stages)


def tip_amount_model(trips: DataFrame) -> DataFrame:
    """Held-out RMSE of a tip model for card trips against predicting the training mean."""
    money = ["fare_amount", "extra", "mta_tax", "tolls_amount", "improvement_surcharge",
             "congestion_surcharge", "cbd_congestion_fee"]
    rows = (trips.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull()
                        & F.col("fare_amount").isNotNull())
            .select(PICKUP, "tip_amount",
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in money],
                    F.coalesce("trip_distance", F.lit(0.0)).alias("trip_distance")))
    train, test = _split(rows)
    model = _huber(money + ["trip_distance"], "tip_amount").fit(train)
    mean_tip = train.agg(F.avg("tip_amount")).first()[0]
    scored = model.transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("tip_amount")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean_tip) - F.col("tip_amount")) ** 2)).alias("baseline_rmse"),
    )


def _duration_rows(trips: DataFrame) -> DataFrame:
    minutes = _minutes()
    return (trips.select(PICKUP, "trip_distance", "PULocationID", "DOLocationID", minutes.alias("minutes"))
            .where((F.col("minutes") >= 1) & (F.col("minutes") <= 180)
                   & (F.col("trip_distance") >= 0.01) & (F.col("trip_distance") <= 100))
            .withColumn("hour", F.hour(PICKUP))
            .withColumn("weekday", F.dayofweek(PICKUP)))


def trip_duration_model(trips: DataFrame) -> DataFrame:
    """Held-out MAE of a duration model against predicting the training median."""
    rows = _duration_rows(trips)
    train, test = _split(rows)
    model = _huber(["trip_distance"], "minutes", ["hour", "weekday"]).fit(train)
    # Lower median: the smallest value with at least half of the values at or below it.
    median = train.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes)")).first()[0]
    scored = model.transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("prediction") - F.col("minutes"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("minutes"))).alias("baseline_mae"),
    )


def fare_anomaly_model(trips: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score every trip's fare against the fare expected from distance, duration and zones.

    The expected fare comes from a Huber regression on distance, duration and
    pickup/drop-off zone; a trip is flagged when its residual exceeds
    ``threshold`` robust standard deviations (1.4826 x median absolute residual).
    """
    zoned = {"PULocationID": "_from", "DOLocationID": "_to"}
    rows = (trips.select(PICKUP, F.coalesce("PULocationID", F.lit(0)).alias("PULocationID"),
                         F.coalesce("DOLocationID", F.lit(0)).alias("DOLocationID"), "trip_distance",
                         "fare_amount", _minutes().alias("minutes"))
            .where(F.col("fare_amount").isNotNull() & F.col("trip_distance").isNotNull())
            .withColumns({name: F.when(F.col(c).between(1, LAST_ZONE_ID), F.col(c)).otherwise(0) for c, name in zoned.items()}))
    fit_rows = rows.where((F.col("minutes") > 0) & (F.col("minutes") <= 180)
                          & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100))
    model = _huber(["trip_distance", "minutes"], "fare_amount", list(zoned.values())).fit(fit_rows)
    scored = model.transform(rows)
    scored = scored.withColumn("residual", F.col("fare_amount") - F.col("prediction"))
    mad = scored.agg(F.percentile_approx(F.abs("residual"), 0.5, 10_000)).first()[0] or 0.0
    scale = max(1.4826 * mad, 0.01)
    return scored.select(
        PICKUP, "PULocationID", "DOLocationID", "trip_distance", "minutes", "fare_amount",
        F.col("prediction").alias("expected_fare"), "residual",
        (F.abs("residual") / F.lit(scale)).alias("anomaly_score"),
        (F.abs("residual") / F.lit(scale) > threshold).alias("is_anomaly"),
    )


def run_tip_amount_model(spark: SparkSession, folder: str) -> DataFrame:
    return tip_amount_model(tables.green_trips(spark, folder))


def run_trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    return trip_duration_model(tables.green_trips(spark, folder))


def run_fare_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    return fare_anomaly_model(tables.green_trips(spark, folder))
