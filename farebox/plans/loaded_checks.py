"""Checks and questions over a loaded yellow table (one month, or months accumulated).

These are the by-hand checks run after a load (count, preview, time span) and
the questions asked of the stored table, as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.relational import first_k, on_date, top_k

PICKUP = "tpep_pickup_datetime"


def trip_total(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count(F.lit(1)).alias("trip_count"))


def trip_preview(trips: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows with all columns."""
    return trips.limit(n)


def pickup_time_span(trips: DataFrame) -> DataFrame:
    return trips.agg(F.min(PICKUP).alias("min_pickup"), F.max(PICKUP).alias("max_pickup"))


def average_trip_distance(trips: DataFrame) -> DataFrame:
    """Mean distance over non-NULL values, outliers included."""
    return trips.agg(F.avg("trip_distance").alias("avg_distance"))


def trips_per_day(trips: DataFrame, k: int = 10) -> DataFrame:
    """Trips for the ``k`` earliest pickup dates that have trips (NULL date last)."""
    daily = trips.groupBy(F.to_date(PICKUP).alias("trip_date")).agg(F.count(F.lit(1)).alias("num_trips"))
    return first_k(daily, "trip_date", k)


def top_pickup_locations(trips: DataFrame, k: int = 10) -> DataFrame:
    """Busiest pickup ids by trip count, no lookup join: unknown and NULL ids stay."""
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("num_trips"))
    return top_k(counts, "num_trips", k, ["PULocationID"])


def trips_on_date(trips: DataFrame, day: str = "2021-02-15") -> DataFrame:
    """Every trip picked up on ``day``, whatever monthly file it came in.

    When the table stores ``pickup_date`` the filter also tests it, so Parquet
    skips row groups of other days; the column is dropped from the result.
    """
    rows = trips.where(on_date(PICKUP, day))
    if "pickup_date" in trips.columns:
        rows = rows.where(F.col("pickup_date") == F.lit(day).cast("date")).drop("pickup_date")
    return rows


def head_rows(loaded: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines of the file, by their stored ordinal."""
    return loaded.where(F.col("index") < n).orderBy("index")


def post_load_checks(loaded: DataFrame, preview: int = 0) -> DataFrame:
    """Row count and pickup time span of a freshly loaded table, in one scan.

    ``preview`` > 0 also prints that many stored rows, as the by-hand check does.
    """
    if preview:
        loaded.limit(preview).show(truncate=False)
    return loaded.agg(F.count(F.lit(1)).alias("trip_count"),
                      F.min(PICKUP).alias("min_pickup"), F.max(PICKUP).alias("max_pickup"))


def with_chunks(numbered: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Tag numbered lines with ``chunk_id = index div chunk_size``."""
    chunk = F.floor(F.col("index") / F.lit(chunk_size)).cast("bigint")
    return numbered.select(chunk.alias("chunk_id"), *numbered.columns)


def chunk_row_counts(numbered: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    return (with_chunks(numbered.select("index"), chunk_size)
            .groupBy("chunk_id").agg(F.count(F.lit(1)).alias("row_count")))
