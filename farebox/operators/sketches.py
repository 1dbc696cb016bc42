"""Approximate answers with stated error bounds: distinct routes, fare quantiles, heavy hitters.

Each estimate is a mergeable sketch built per task and merged in the shuffle, so
the shuffle carries sketches (kilobytes per group), never the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.plans import tables

# Relative standard deviation of the distinct-count sketch (HyperLogLog++):
# 0.01 keeps estimates well inside 5% of the exact count.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_routes(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (pickup, drop-off) zone pairs per pickup date."""
    route = F.struct("PULocationID", "DOLocationID")
    return (trips.groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date"))
            .agg(F.approx_count_distinct(route, rsd).alias("distinct_routes")))


def approx_fare_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of ``total_amount`` per monthly file.

    A file without any amount has NULL quantiles. Each returned value occurs in the data; its rank is within n/accuracy of q*n.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (trips.groupBy("source_file").agg(q.alias("q"))
            .select("source_file", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_pickup_zones(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zone ids holding at least ``share`` of all lines, with their counts.

    Counts are exact per id (a grouped count with map-side partial aggregation,
    so a zone holding a third of all lines costs one partial row per task); the
    threshold is applied to the total over all lines, NULL ids included.
    """
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("approx_trips"))
    total = F.sum("approx_trips").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .where(F.col("PULocationID").isNotNull() & (F.col("approx_trips") >= F.lit(share) * F.col("_total")))
            .select("PULocationID", "approx_trips"))


def run_approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_routes(tables.green_trips(spark, folder))


def run_approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_fare_quantiles(tables.yellow_trips(spark, folder))


def run_approx_top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_pickup_zones(tables.yellow_trips(spark, folder))


# The exact counts the heavy-hitter report returns, as DuckDB SQL over the raw tables.
APPROX_TOP_PICKUP_ZONES_SQL = (
    "WITH t AS (SELECT CASE WHEN TRY_CAST(PULocationID AS DECIMAL(38,10)) = "
    "floor(TRY_CAST(PULocationID AS DECIMAL(38,10))) THEN CAST(TRY_CAST(PULocationID AS DECIMAL(38,10)) AS BIGINT) "
    "END AS PULocationID FROM yellow_trips_raw), c AS (SELECT PULocationID, COUNT(*) AS approx_trips FROM t GROUP BY 1) "
    "SELECT PULocationID, approx_trips FROM c WHERE PULocationID IS NOT NULL "
    "AND approx_trips >= 0.01 * (SELECT SUM(approx_trips) FROM c)"
)
