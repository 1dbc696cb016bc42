"""Stored totals for each pickup month, kept current as files arrive or arrive again corrected.

Each delivery of a file adds its own share of every month's totals to a table: counts and
sums as they are, distinct routes and the median as sketches that can be merged. Only the
delivered file is read. Readers merge the latest delivery of each file, so a file that comes
again replaces what it brought before, and a delivery recorded twice counts once. Shares are
a few rows for each file, whatever its size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
#: Size of the sketches: distinct routes within about 1%, the median within about 0.3% of the ranks.
ROUTE_BITS, RANK_SIZE = 16, 2000


def month_shares(trips: DataFrame) -> DataFrame:
    """What the typed trips of one file add to each pickup month; trips without a pickup time add nothing."""
    route = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(), F.concat_ws(">", "PULocationID", "DOLocationID"))
    return (trips.where(F.col(PICKUP).isNotNull()).groupBy(F.date_format(PICKUP, "yyyy-MM").alias("pickup_month"))
            .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"), F.count("total_amount").alias("priced"),
                 F.hll_sketch_agg(route, ROUTE_BITS).alias("routes"), F.kll_sketch_agg_double("total_amount", RANK_SIZE).alias("totals")))


def record_delivery(trips: DataFrame, location: str, file: str, arrival: int) -> None:
    """Add the shares of one delivered file to the table at ``location``.

    ``arrival`` rises from delivery to delivery of a file. A file without trips leaves a row
    without a month, so that it, too, replaces an earlier delivery.
    """
    delivery = trips.sparkSession.range(1).select(F.lit(file).alias("source_file"), F.lit(arrival).cast("long").alias("arrival"), F.lit(uuid.uuid4().hex).alias("delivery"))
    delivery.join(month_shares(trips), how="left").write.mode("append").parquet(location)


def current_totals(spark: SparkSession, location: str) -> DataFrame:
    """``pickup_month``, ``trips``, ``revenue``, distinct ``routes`` and ``median_total`` over the latest delivery of every file."""
    shares = spark.read.parquet(location)
    latest = shares.groupBy("source_file").agg(F.max(F.struct("arrival", "delivery")).alias("latest"))
    current = shares.join(latest, "source_file").where((F.struct("arrival", "delivery") == F.col("latest")) & F.col("pickup_month").isNotNull())
    merged = current.groupBy("pickup_month").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"), F.sum("priced").alias("priced"),
        F.hll_union_agg("routes").alias("routes"), F.kll_merge_agg_double("totals", RANK_SIZE).alias("totals"))
    return merged.select("pickup_month", "trips", "revenue", F.hll_sketch_estimate("routes").alias("routes"),
                         F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_double("totals", F.lit(0.5))).alias("median_total"))
