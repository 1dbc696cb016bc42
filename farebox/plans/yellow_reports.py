"""Reports over the whole yellow feed, typed leniently.

Lenient typing (text that cannot be typed reads as NULL) lets a report cover
every line of every monthly file, including the lines a strict load rejects.
Each report is one scan with map-side partial aggregation; a pickup zone that
holds a large share of lines (zone 237 in the feed) is pre-aggregated in each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.relational import checked_broadcast, money_sum, role_columns, top_k
from farebox.plans import tables
from farebox.schemas import YELLOW_TYPES
from farebox.sources.files import month_of_file

PICKUP = "tpep_pickup_datetime"


def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (pickup, drop-off) zone id pairs; NULL is a value."""
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    return top_k(pairs, "trips", k, ["PULocationID", "DOLocationID"])


def hourly_pickup_counts(trips: DataFrame) -> DataFrame:
    """Pickups per calendar date and wall-clock hour; NULL pickups drop."""
    return (trips.where(F.col(PICKUP).isNotNull())
            .groupBy(F.to_date(PICKUP).alias("pickup_date"), F.hour(PICKUP).cast("int").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def airport_trip_summary(trips: DataFrame, zone_lookup: DataFrame, service_zone: str = "Airports") -> DataFrame:
    """Per monthly file: pickups at and drop-offs to airport zones, and flat-fare trips."""
    airports = zone_lookup.where(F.col("service_zone") == service_zone).select("LocationID").distinct()
    pu = checked_broadcast(airports.select(F.col("LocationID").alias("pu_air")))
    do = checked_broadcast(airports.select(F.col("LocationID").alias("do_air")))
    flagged = (trips.select("source_file", "PULocationID", "DOLocationID", "RatecodeID")
               .join(pu, F.col("PULocationID") == F.col("pu_air"), "left")
               .join(do, F.col("DOLocationID") == F.col("do_air"), "left"))
    return flagged.groupBy("source_file").agg(
        F.count_if(F.col("pu_air").isNotNull()).alias("airport_pickups"),
        F.count_if(F.col("do_air").isNotNull()).alias("airport_dropoffs"),
        F.count_if(F.col("RatecodeID") == 2).alias("flat_fare_trips"),
    )


def stray_pickup_rows(trips: DataFrame) -> DataFrame:
    """Per monthly file: lines picked up outside the month the file is named for."""
    # A file name without a month gives no month, and so no stray lines.
    start = F.concat(month_of_file(F.col("source_file")), F.lit("-01")).try_cast("date")
    lo = start.cast("timestamp_ntz")
    hi = F.add_months(start, 1).cast("timestamp_ntz")
    ts = F.col(PICKUP)
    outside = ts.isNotNull() & ((ts < lo) | (ts >= hi))
    return trips.groupBy("source_file").agg(
        F.count_if(outside).alias("outside_count"),
        F.min(F.when(outside, ts)).alias("earliest_pickup"),
        F.max(F.when(outside, ts)).alias("latest_pickup"),
    )


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    return trips.groupBy("source_file", "passenger_count").agg(F.count(F.lit(1)).alias("trips"))


def monthly_trip_summary(trips: DataFrame) -> DataFrame:
    """Per monthly file: lines, revenue (exact to the cent) and mean distance (outliers kept)."""
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def vendor_monthly_share(trips: DataFrame) -> DataFrame:
    """Each vendor's trips and share of trips per pickup month (``YYYY-MM``)."""
    counts = (trips.where(F.col(PICKUP).isNotNull())
              .groupBy(F.date_format(PICKUP, "yyyy-MM").alias("pickup_month"), "VendorID")
              .agg(F.count(F.lit(1)).alias("trips")))
    # Window over the aggregated rows only: months x vendors.
    month_total = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return counts.withColumn("share", F.col("trips") / month_total)


def busiest_hour_per_zone(trips: DataFrame) -> DataFrame:
    """For each pickup zone id, the wall-clock hour with most pickups (smallest hour on a tie)."""
    hourly = (trips.where(F.col(PICKUP).isNotNull())
              .groupBy("PULocationID", F.hour(PICKUP).alias("hour"))
              .agg(F.count(F.lit(1)).alias("trips")))
    # max over (trips, -hour) picks the most trips, then the smallest hour.
    best = hourly.groupBy("PULocationID").agg(F.max(F.struct("trips", (-F.col("hour")).alias("neg"))).alias("b"))
    return best.select("PULocationID", (-F.col("b.neg")).cast("int").alias("busiest_hour"),
                       F.col("b.trips").alias("trips"))


def congestion_surcharge_by_month(trips: DataFrame) -> DataFrame:
    return trips.groupBy("source_file").agg(
        F.count_if(F.col("congestion_surcharge") > 0).alias("charged_trips"),
        money_sum("congestion_surcharge").alias("surcharge_sum"),
    )


def fleet_daily_comparison(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips and revenue per fleet and pickup date; NULL pickups drop."""
    both = (yellow.select(F.lit("yellow").alias("fleet"), F.col(PICKUP).alias("ts"), "total_amount")
            .unionByName(green.select(F.lit("green").alias("fleet"), F.col("lpep_pickup_datetime").alias("ts"),
                                      "total_amount")))
    return (both.where(F.col("ts").isNotNull())
            .groupBy("fleet", F.to_date("ts").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")))


def borough_flow_by_month(yellow: DataFrame, green: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips and revenue of both fleets per pickup month, pickup borough and drop-off borough.

    Trips are first summed by month and pair of zone ids, so the lookups join small
    rows. Ids missing from the lookup and NULL pickups drop.
    """
    ids = ["PULocationID", "DOLocationID"]
    both = (yellow.select(F.col(PICKUP).alias("ts"), *ids, "total_amount")
            .unionByName(green.select(F.col("lpep_pickup_datetime").alias("ts"), *ids, "total_amount")))
    pairs = (both.where(F.col("ts").isNotNull()).groupBy(F.date_format("ts", "yyyy-MM").alias("pickup_month"), *ids)
             .agg(F.count(F.lit(1)).alias("n"), money_sum("total_amount").alias("amount")))
    pu, do = (checked_broadcast(role_columns(zone_lookup, role, ["Borough"])) for role in ("pu", "do"))
    return (pairs.join(pu, F.col("PULocationID") == F.col("pu_LocationID")).join(do, F.col("DOLocationID") == F.col("do_LocationID"))
            .groupBy("pickup_month", F.col("pu_Borough").alias("pickup_borough"), F.col("do_Borough").alias("dropoff_borough"))
            .agg(F.sum("n").alias("trips"), money_sum("amount").alias("revenue")))


# Runners over a folder of tables.

def run_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return top_routes(tables.yellow_trips(spark, folder))


def run_hourly_pickup_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_pickup_counts(tables.yellow_trips(spark, folder))


def run_airport_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    return airport_trip_summary(tables.yellow_trips(spark, folder), tables.zones(spark, folder))


def run_stray_pickup_rows(spark: SparkSession, folder: str) -> DataFrame:
    return stray_pickup_rows(tables.yellow_trips(spark, folder))


def run_passenger_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return passenger_count_distribution(tables.yellow_trips(spark, folder))


def run_monthly_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_trip_summary(tables.yellow_trips(spark, folder))


def run_vendor_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    return vendor_monthly_share(tables.yellow_trips(spark, folder))


def run_busiest_hour_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_hour_per_zone(tables.yellow_trips(spark, folder))


def run_congestion_surcharge_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return congestion_surcharge_by_month(tables.yellow_trips(spark, folder))


def run_fleet_daily_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_daily_comparison(tables.yellow_trips(spark, folder), tables.green_trips(spark, folder))


def run_borough_flow_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return borough_flow_by_month(tables.yellow_trips(spark, folder), tables.green_trips(spark, folder), tables.zones(spark, folder))


# The same results stated as DuckDB SQL over the raw tables as views.

NULL_SPELLINGS_SQL = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                   "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _sql_int(c: str) -> str:
    d = f"TRY_CAST(CASE WHEN {c} IN ({NULL_SPELLINGS_SQL}) THEN NULL ELSE {c} END AS DECIMAL(38,10))"
    return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END AS {c}"


def _sql_double(c: str) -> str:
    return f"TRY_CAST(CASE WHEN {c} IN ({NULL_SPELLINGS_SQL}) THEN NULL ELSE {c} END AS DOUBLE) AS {c}"


def _sql_ts(c: str) -> str:
    return f"TRY_CAST(CASE WHEN {c} IN ({NULL_SPELLINGS_SQL}) THEN NULL ELSE {c} END AS TIMESTAMP) AS {c}"


def typed_sql(column: str) -> str:
    """SQL typing one yellow text column by its declared kind (NULL when it does not fit)."""
    kind = YELLOW_TYPES[column]
    if kind == "bigint":
        return _sql_int(column)
    if kind == "double":
        return _sql_double(column)
    if kind == "timestamp_ntz":
        return _sql_ts(column)
    return f"CASE WHEN {column} IN ({NULL_SPELLINGS_SQL}) THEN NULL ELSE {column} END AS {column}"


# The yellow feed typed leniently, as a common table expression ``y``.
YELLOW_TYPED_CTE = (
    "WITH y AS (SELECT source_file, "
    + ", ".join([_sql_int(c) for c in ("VendorID", "passenger_count", "RatecodeID", "PULocationID",
                                       "DOLocationID", "payment_type")]
                + [_sql_double(c) for c in ("trip_distance", "total_amount", "congestion_surcharge")]
                + [_sql_ts("tpep_pickup_datetime")])
    + " FROM yellow_trips_raw) ")

HOURLY_PICKUP_COUNTS_SQL = YELLOW_TYPED_CTE + (
    "SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) "
    "AS pickup_hour, COUNT(*) AS trips FROM y WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2")

PASSENGER_COUNT_DISTRIBUTION_SQL = YELLOW_TYPED_CTE + (
    "SELECT source_file, passenger_count, COUNT(*) AS trips FROM y GROUP BY 1, 2")

MONTHLY_TRIP_SUMMARY_SQL = YELLOW_TYPED_CTE + (
    "SELECT source_file, COUNT(*) AS trips, SUM(total_amount) AS revenue, AVG(trip_distance) AS avg_distance "
    "FROM y GROUP BY 1")

CONGESTION_SURCHARGE_BY_MONTH_SQL = YELLOW_TYPED_CTE + (
    "SELECT source_file, COUNT(*) FILTER (WHERE congestion_surcharge > 0) AS charged_trips, "
    "SUM(congestion_surcharge) AS surcharge_sum FROM y GROUP BY 1")

STRAY_PICKUP_ROWS_SQL = YELLOW_TYPED_CTE + (
    ", m AS (SELECT *, CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS TIMESTAMP) AS lo FROM y) "
    "SELECT source_file, COUNT(*) FILTER (WHERE tpep_pickup_datetime < lo OR "
    "tpep_pickup_datetime >= lo + INTERVAL 1 MONTH) AS outside_count, "
    "MIN(tpep_pickup_datetime) FILTER (WHERE tpep_pickup_datetime < lo OR "
    "tpep_pickup_datetime >= lo + INTERVAL 1 MONTH) AS earliest_pickup, "
    "MAX(tpep_pickup_datetime) FILTER (WHERE tpep_pickup_datetime < lo OR "
    "tpep_pickup_datetime >= lo + INTERVAL 1 MONTH) AS latest_pickup FROM m GROUP BY 1")

VENDOR_MONTHLY_SHARE_SQL = YELLOW_TYPED_CTE + (
    "SELECT pickup_month, VendorID, trips, trips / SUM(trips) OVER (PARTITION BY pickup_month) AS share FROM "
    "(SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, VendorID, COUNT(*) AS trips FROM y "
    "WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)")

BUSIEST_HOUR_PER_ZONE_SQL = YELLOW_TYPED_CTE + (
    "SELECT PULocationID, CAST(hour AS INTEGER) AS busiest_hour, trips FROM (SELECT PULocationID, hour, trips, "
    "ROW_NUMBER() OVER (PARTITION BY PULocationID ORDER BY trips DESC, hour ASC) AS rn FROM "
    "(SELECT PULocationID, hour(tpep_pickup_datetime) AS hour, COUNT(*) AS trips FROM y "
    "WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1")

AIRPORT_TRIP_SUMMARY_SQL = YELLOW_TYPED_CTE + (
    ", a AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE service_zone = 'Airports') "
    "SELECT source_file, COUNT(*) FILTER (WHERE PULocationID IN (SELECT LocationID FROM a)) AS airport_pickups, "
    "COUNT(*) FILTER (WHERE DOLocationID IN (SELECT LocationID FROM a)) AS airport_dropoffs, "
    "COUNT(*) FILTER (WHERE RatecodeID = 2) AS flat_fare_trips FROM y GROUP BY 1")

FLEET_DAILY_COMPARISON_SQL = YELLOW_TYPED_CTE + (
    "SELECT fleet, CAST(ts AS DATE) AS pickup_date, COUNT(*) AS trips, SUM(total_amount) AS revenue FROM ("
    "SELECT 'yellow' AS fleet, tpep_pickup_datetime AS ts, total_amount FROM y UNION ALL "
    "SELECT 'green', lpep_pickup_datetime, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END "
    "FROM green_trips) WHERE ts IS NOT NULL GROUP BY 1, 2")
