"""The four questions asked of a month of green trips and the zone lookup.

Each question is a function over DataFrames with its constants as parameters,
plus a runner that reads a folder of tables. Every plan scans with pushed
filters, broadcasts the (size-checked) lookup and shuffles only partial
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.relational import (
    checked_broadcast,
    in_date_range,
    in_time_range,
    money_sum,
    on_date,
    role_columns,
    top_k,
)
from farebox.plans import tables
from farebox.session import sql_settings

PICKUP = "lpep_pickup_datetime"


def short_trip_count(trips: DataFrame, start: str = "2025-11-01", end: str = "2025-12-01",
                     max_distance: float = 1, pickup: str = PICKUP) -> DataFrame:
    """Trips picked up in ``[start, end)`` whose distance is at most ``max_distance``.

    Zero and negative distances count; NULL (and NaN, read as NULL) do not.
    """
    return (trips.where(in_time_range(pickup, start, end) & (F.col("trip_distance") <= max_distance))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def longest_trip_day(trips: DataFrame, cap: float = 100, k: int = 1, pickup: str = PICKUP) -> DataFrame:
    """Dates holding the longest trips strictly under ``cap``; no month filter."""
    per_day = longest_trip_per_day(trips, cap, pickup)
    return top_k(per_day, "max_distance", k, ["pickup_date"])


def longest_trip_per_day(trips: DataFrame, cap: float = 100, pickup: str = PICKUP) -> DataFrame:
    """Longest trip distance under ``cap`` for every pickup date that has one."""
    return (trips.where(F.col("trip_distance") < cap)
            .groupBy(F.to_date(pickup).alias("pickup_date"))
            .agg(F.max("trip_distance").alias("max_distance")))


def top_pickup_zones(trips: DataFrame, zone_lookup: DataFrame, day: str = "2025-11-18", k: int = 5,
                     pickup: str = PICKUP) -> DataFrame:
    """Pickup zone names ranked by summed ``total_amount`` for trips picked up on ``day``.

    Grouped by name, so ids sharing a name merge; ids missing from the lookup drop.
    """
    pu = checked_broadcast(role_columns(zone_lookup, "pu"))
    day_trips = trips.where(on_date(pickup, day)).select("PULocationID", "total_amount")
    joined = day_trips.join(pu, F.col("PULocationID") == F.col("pu_LocationID"), "inner")
    sums = joined.groupBy(F.col("pu_Zone").alias("Zone")).agg(money_sum("total_amount").alias("total_sum"))
    return top_k(sums, "total_sum", k, ["Zone"])


def top_tip_dropoff_zones(trips: DataFrame, zone_lookup: DataFrame, pickup_zone: str = "Marlow Harbor North",
                          start: str = "2025-11-01", end: str = "2025-12-01", k: int = 5,
                          pickup: str = PICKUP) -> DataFrame:
    """Drop-off zone names ranked by their largest single tip, for one pickup zone and date range.

    The pickup role is joined first and filtered to the named zone, so the second
    join only sees that zone's trips.
    """
    pu = checked_broadcast(role_columns(zone_lookup, "pu").where(F.col("pu_Zone") == pickup_zone))
    do = checked_broadcast(role_columns(zone_lookup, "do"))
    rows = (trips.where(in_date_range(pickup, start, end))
            .select("PULocationID", "DOLocationID", "tip_amount")
            .join(pu, F.col("PULocationID") == F.col("pu_LocationID"), "inner")
            .join(do, F.col("DOLocationID") == F.col("do_LocationID"), "inner"))
    best = rows.groupBy(F.col("do_Zone").alias("dropoff_zone")).agg(F.max("tip_amount").alias("max_tip"))
    return top_k(best, "max_tip", k, ["dropoff_zone"])


QUESTIONS = {
    3: "How many trips picked up in November 2025 had a distance of at most 1 mile?",
    4: "Which pickup day had the longest trip under 100 miles?",
    5: "Which pickup zones had the largest total amount on 2025-11-18?",
    6: "For pickups in the named zone in November 2025, which drop-off zones had the largest tip?",
}


def _ranked(answer: DataFrame, question: int, label, value, order) -> DataFrame:
    # Answers hold at most k rows, so numbering them in one window is cheap.
    w = Window.orderBy(*order)
    return answer.select(
        F.lit(question).cast("int").alias("question"),
        F.row_number().over(w).cast("int").alias("rank"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def green_question_answers(trips: DataFrame, zone_lookup: DataFrame, verbose: bool = False,
                           pickup_zone: str = "Marlow Harbor North") -> DataFrame:
    """Answers to the four questions, one row per answer row: question, rank, label, value."""
    q3 = short_trip_count(trips)
    q4 = longest_trip_day(trips)
    q5 = top_pickup_zones(trips, zone_lookup)
    q6 = top_tip_dropoff_zones(trips, zone_lookup, pickup_zone=pickup_zone)
    if verbose:
        for number, answer in zip(QUESTIONS, (q3, q4, q5, q6)):
            print(f"Question {number}: {QUESTIONS[number]}")
            answer.show(truncate=False)
    parts = [
        _ranked(q3, 3, F.lit(None), F.col("trip_count"), [F.col("trip_count")]),
        _ranked(q4, 4, F.date_format("pickup_date", "yyyy-MM-dd"), F.col("max_distance"),
                [F.desc_nulls_first("max_distance"), F.asc_nulls_last("pickup_date")]),
        _ranked(q5, 5, F.col("Zone"), F.col("total_sum"),
                [F.desc_nulls_first("total_sum"), F.asc_nulls_last("Zone")]),
        _ranked(q6, 6, F.col("dropoff_zone"), F.col("max_tip"),
                [F.desc_nulls_first("max_tip"), F.asc_nulls_last("dropoff_zone")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame]) -> DataFrame:
    """Run SQL text over the given frames registered as temporary views.

    Double-quoted names are identifiers with their case kept (as in PostgreSQL),
    never string constants, so ``z."Zone"`` names the column.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    with sql_settings(spark, spark__sql__ansi__doubleQuotedIdentifiers="true"):
        return spark.sql(text)


# The revenue-by-zone question as SQL text over the loaded tables.
TOP_ZONES_SQL = (
    'SELECT z."Zone", SUM(g.total_amount) AS total_sum '
    'FROM green_taxi_data g JOIN zones z ON g."PULocationID" = z."LocationID" '
    "WHERE DATE(g.lpep_pickup_datetime) = '2025-11-18' "
    'GROUP BY z."Zone" ORDER BY total_sum DESC NULLS FIRST LIMIT 5'
)


# Runners over a folder of tables.

def run_short_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    return short_trip_count(tables.green_trips(spark, folder))


def run_longest_trip_day(spark: SparkSession, folder: str) -> DataFrame:
    return longest_trip_day(tables.green_trips(spark, folder))


def run_longest_trip_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return longest_trip_per_day(tables.green_trips(spark, folder))


def run_top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return top_pickup_zones(tables.green_trips(spark, folder), tables.zones(spark, folder))


def run_top_tip_dropoff_zones(spark: SparkSession, folder: str) -> DataFrame:
    return top_tip_dropoff_zones(tables.green_trips(spark, folder), tables.zones(spark, folder))


def run_green_question_answers(spark: SparkSession, folder: str) -> DataFrame:
    return green_question_answers(tables.green_trips(spark, folder), tables.zones(spark, folder), verbose=True)


def run_sql_query(spark: SparkSession, folder: str) -> DataFrame:
    views = {"green_taxi_data": tables.green_trips(spark, folder), "zones": tables.zones(spark, folder)}
    return run_sql(spark, TOP_ZONES_SQL, views)


# The questions with a unique answer, stated as DuckDB SQL over the raw tables as views.

SHORT_TRIP_COUNT_SQL = (
    "SELECT COUNT(*) AS trip_count FROM green_trips "
    "WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00' "
    "AND lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00' "
    "AND trip_distance <= 1 AND NOT isnan(trip_distance)")

LONGEST_TRIP_PER_DAY_SQL = (
    "SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, MAX(trip_distance) AS max_distance "
    "FROM green_trips WHERE trip_distance < 100 AND NOT isnan(trip_distance) GROUP BY 1")
