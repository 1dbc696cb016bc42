"""Fastest usual travel times between zones, directly or through others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.ordered import lower_median
from farebox.plans import tables
from farebox.session import materialize

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def direct_links(trips: DataFrame, places: DataFrame) -> DataFrame:
    """``from_zone``, ``to_zone`` and the median ``seconds`` of the trips between two different ``places``."""
    place = places.select("LocationID").distinct()
    durations = trips.where((F.col(DROPOFF) > F.col(PICKUP)) & (F.col("PULocationID") != F.col("DOLocationID"))).select(
        F.col("PULocationID").alias("from_zone"), F.col("DOLocationID").alias("to_zone"), F.expr(f"timestampdiff(MICROSECOND, {PICKUP}, {DROPOFF}) / 1000000D").alias("lasts"))
    medians = lower_median(durations, "lasts", "seconds", ["from_zone", "to_zone"])
    return (medians.join(place.withColumnRenamed("LocationID", "from_zone"), "from_zone", "left_semi")
            .join(place.withColumnRenamed("LocationID", "to_zone"), "to_zone", "left_semi").select("from_zone", "to_zone", "seconds"))


def fastest_routes(links: DataFrame) -> DataFrame:
    """``from_zone``, ``to_zone``, the least ``seconds`` over any number of links, and the fewest ``links`` that take as long.

    Each round carries the routes that the last one found or improved on by one more link and
    keeps what is faster, until nothing improves. Rounds are written as tables. The joins meet
    in the middle zone, so their size depends on the number of zones, not of trips.
    """
    pair = ["from_zone", "to_zone"]
    links = materialize(links.select(*pair, "seconds"), "links")
    known = links.select(*pair, F.struct("seconds", F.lit(1).alias("links")).alias("best"))
    found = known
    step = links.select(F.col("from_zone").alias("via"), F.col("to_zone").alias("onward"), F.col("seconds").alias("more"))
    while True:
        longer = (found.join(step, F.col("to_zone") == F.col("via")).where("from_zone != onward")
                  .groupBy("from_zone", F.col("onward").alias("to_zone"))
                  .agg(F.min(F.struct((F.col("best.seconds") + F.col("more")).alias("seconds"), (F.col("best.links") + 1).alias("links"))).alias("longer")))
        merged = materialize(known.join(longer, pair, "full").select(
            *pair, F.least("best", "longer").alias("best"), F.coalesce(F.col("longer") < F.col("best"), F.col("best").isNull()).alias("better")), "routes")
        known, found = merged.select(*pair, "best"), merged.where("better").select(*pair, "best")
        if found.isEmpty():
            return known.select(*pair, "best.seconds", "best.links")


def fastest_zone_routes(trips: DataFrame, zones: DataFrame, nowhere: Sequence[int] = (264, 265)) -> DataFrame:
    """Every ordered pair of zones with a route: the median time of direct trips, the fastest time, and its number of links.

    Zones in ``nowhere`` stand for unknown or outside places and are no part of any route.
    """
    links = materialize(direct_links(trips, zones.where(~F.col("LocationID").isin(*nowhere))), "links")
    direct = links.withColumnRenamed("seconds", "direct_seconds")
    return (fastest_routes(links).withColumnRenamed("seconds", "fastest_seconds").join(direct, ["from_zone", "to_zone"], "left")
            .select("from_zone", "to_zone", "direct_seconds", "fastest_seconds", "links"))


def run_fastest_zone_routes(spark: SparkSession, folder: str) -> DataFrame:
    return fastest_zone_routes(tables.yellow_trips(spark, folder), tables.zones(spark, folder))
