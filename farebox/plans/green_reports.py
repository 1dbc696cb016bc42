"""Daily and per-zone reports over green trips and the zone lookup.

All are single-pass aggregations: partial aggregates are combined map-side, so a
hot pickup zone (one zone may hold a large share of trips) only adds rows to
its own partial sums, never to a single reducer's input. Windows run over
already-aggregated (zone, date) rows, which are bounded by zones x days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.relational import checked_broadcast, money_sum, role_columns
from farebox.plans import tables

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


def daily_zone_revenue(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and pickup zone id."""
    return (trips.groupBy(F.to_date(PICKUP).alias("pickup_date"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")))


def borough_daily_revenue(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and pickup borough; unknown ids drop."""
    pu = checked_broadcast(role_columns(zone_lookup, "pu", ["Borough"]))
    return (trips.select(PICKUP, "PULocationID", "total_amount")
            .join(pu, F.col("PULocationID") == F.col("pu_LocationID"), "inner")
            .groupBy(F.to_date(PICKUP).alias("pickup_date"), F.col("pu_Borough").alias("Borough"))
            .agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")))


def zone_pair_trip_counts(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips between named pickup and drop-off zones; ids missing from the lookup drop."""
    # Count id pairs first: the joins then see at most (zones x zones) rows.
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    pu = checked_broadcast(role_columns(zone_lookup, "pu"))
    do = checked_broadcast(role_columns(zone_lookup, "do"))
    return (pairs.join(pu, F.col("PULocationID") == F.col("pu_LocationID"), "inner")
            .join(do, F.col("DOLocationID") == F.col("do_LocationID"), "inner")
            .groupBy(F.col("pu_Zone").alias("pickup_zone"), F.col("do_Zone").alias("dropoff_zone"))
            .agg(F.sum("n").alias("trips")))


def duration_micros(trips: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> F.Column:
    """Drop-off minus pickup in microseconds, on wall-clock values (no time-zone shift)."""
    return F.timestamp_diff("MICROSECOND", F.col(pickup), F.col(dropoff))


def trip_duration_by_day(trips: DataFrame) -> DataFrame:
    """Trip duration in minutes per pickup date: count, mean, minimum and maximum."""
    return (trips.select(F.to_date(PICKUP).alias("pickup_date"), duration_micros(trips).alias("us"))
            .groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("trips"),
                 # A double-accumulated mean: a BIGINT sum of microseconds could
                 # overflow on a day holding tens of billions of trips.
                 (F.avg("us") / F.lit(60_000_000.0)).alias("avg_minutes"),
                 (F.min("us") / F.lit(60_000_000.0)).alias("min_minutes"),
                 (F.max("us") / F.lit(60_000_000.0)).alias("max_minutes")))


def payment_type_tips(trips: DataFrame) -> DataFrame:
    """Trips, tip sum and mean tip per payment type (NULL is a type)."""
    return (trips.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 money_sum("tip_amount").alias("tip_sum"),
                 (money_sum("tip_amount") / F.count("tip_amount")).alias("avg_tip")))


def zone_daily_rank(trips: DataFrame, top: int = 3) -> DataFrame:
    """Pickup zones ranked by trips within each date; ties share a rank; ranks <= ``top`` kept."""
    daily = trips.groupBy(F.to_date(PICKUP).alias("pickup_date"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("pickup_date").orderBy(F.desc("trips"))
    return daily.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def rolling_week_zone_trips(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trips per zone and date, with the trips of the ``days`` calendar days ending that date."""
    daily = trips.groupBy("PULocationID", F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"))
    day_number = F.datediff("pickup_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("PULocationID").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.withColumn("week_trips", F.sum("trips").over(w))


def fare_component_mismatch(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per pickup date: rows whose charges are all present, and those whose total differs."""
    required = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge", "total_amount"]
    optional = ["congestion_surcharge", "cbd_congestion_fee", "ehail_fee"]
    checked = F.lit(True)
    for c in required:
        checked = checked & F.col(c).isNotNull()
    parts = sum((F.col(c) for c in required if c != "total_amount"), F.lit(0.0))
    parts = parts + sum((F.coalesce(F.col(c), F.lit(0.0)) for c in optional), F.lit(0.0))
    mismatch = checked & (F.abs(F.col("total_amount") - parts) > tolerance)
    return (trips.groupBy(F.to_date(PICKUP).alias("pickup_date"))
            .agg(F.count_if(checked).alias("rows_checked"), F.count_if(mismatch).alias("rows_mismatched")))


def unknown_zone_trips(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Zone ids used by trips (per role) that the lookup lacks, with their trip counts."""
    known = checked_broadcast(zone_lookup.select(F.col("LocationID").alias("known_id")).distinct())
    parts = []
    for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        counts = trips.groupBy(F.col(column).alias("location_id")).agg(F.count(F.lit(1)).alias("trips"))
        missing = counts.join(known, F.col("location_id").eqNullSafe(F.col("known_id")), "left_anti")
        parts.append(missing.select(F.lit(role).alias("role"), "location_id", "trips"))
    return parts[0].unionByName(parts[1])


def zone_name_conflicts(zone_lookup: DataFrame) -> DataFrame:
    """Zone names shared by several ids, exactly or after trimming and lower-casing."""
    named = zone_lookup.where(F.col("Zone").isNotNull())
    return (named.groupBy(F.lower(F.trim("Zone")).alias("normalized_name"))
            .agg(F.array_sort(F.collect_set("LocationID")).alias("location_ids"),
                 F.count_distinct("Zone").alias("spellings"),
                 F.count_distinct("LocationID").alias("_ids"))
            .where(F.col("_ids") >= 2).drop("_ids"))


def zone_trip_coverage(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Pickups and drop-offs for every lookup zone, zero for zones without trips."""
    pu = trips.groupBy(F.col("PULocationID").alias("pu_id")).agg(F.count(F.lit(1)).alias("pickups"))
    do = trips.groupBy(F.col("DOLocationID").alias("do_id")).agg(F.count(F.lit(1)).alias("dropoffs"))
    z = zone_lookup.select("LocationID", "Zone")
    return (z.join(pu, F.col("LocationID") == F.col("pu_id"), "left")
            .join(do, F.col("LocationID") == F.col("do_id"), "left")
            .select("LocationID", "Zone",
                    F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
                    F.coalesce("dropoffs", F.lit(0)).cast("bigint").alias("dropoffs")))


def table_profile(df: DataFrame) -> DataFrame:
    """Each column's position, name, short type name and non-null count, with the row count.

    One aggregate computes every count in a single scan; ``inline`` turns the
    single result row into one row per column without leaving the JVM.
    """
    fields = df.schema.fields

    def present(f):
        # NaN is not a value: it counts as missing, like NULL.
        c = F.col(f.name)
        return F.when(~F.isnan(c), c) if f.dataType.simpleString() in ("double", "float") else c

    counts = [F.count(present(f)).alias(f"c{i}") for i, f in enumerate(fields)]
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), *counts)
    pieces = []
    for i, f in enumerate(fields):
        pieces += [F.lit(i + 1), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"c{i}")]
    stacked = agg.select(
        F.col("row_count"),
        F.inline(F.array(*[F.struct(pieces[j].alias("position"), pieces[j + 1].alias("column_name"),
                                     pieces[j + 2].alias("data_type"), pieces[j + 3].alias("non_null_count"))
                           for j in range(0, len(pieces), 4)])),
    )
    return stacked.select(F.col("position").cast("int"), "column_name", "data_type",
                          F.col("non_null_count").cast("bigint"), F.col("row_count").cast("bigint"))


def trip_sample(trips: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return trips.sample(withReplacement=False, fraction=fraction, seed=seed)


# Runners over a folder of tables.

def run_daily_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return daily_zone_revenue(tables.green_trips(spark, folder))


def run_borough_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return borough_daily_revenue(tables.green_trips(spark, folder), tables.zones(spark, folder))


def run_zone_pair_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return zone_pair_trip_counts(tables.green_trips(spark, folder), tables.zones(spark, folder))


def run_trip_duration_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return trip_duration_by_day(tables.green_trips(spark, folder))


def run_payment_type_tips(spark: SparkSession, folder: str) -> DataFrame:
    return payment_type_tips(tables.green_trips(spark, folder))


def run_zone_daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    return zone_daily_rank(tables.green_trips(spark, folder))


def run_rolling_week_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_week_zone_trips(tables.green_trips(spark, folder))


def run_fare_component_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return fare_component_mismatch(tables.green_trips(spark, folder))


def run_unknown_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_zone_trips(tables.green_trips(spark, folder), tables.zones(spark, folder))


def run_zone_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return zone_name_conflicts(tables.zones(spark, folder))


def run_zone_trip_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return zone_trip_coverage(tables.green_trips(spark, folder), tables.zones(spark, folder))


def run_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return table_profile(tables.green_trips(spark, folder))


def run_trip_sample(spark: SparkSession, folder: str) -> DataFrame:
    return trip_sample(spark.read.parquet(tables.table_path(folder, "green_trips")))  # values as stored, NaN included


def run_parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    return tables.green_trips(spark, folder)


# What the reports return, stated as DuckDB SQL over the raw tables as views.

_GREEN_CLEAN = (
    "WITH g AS (SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, "
    "CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount, "
    "CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount, "
    "CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance FROM green_trips), "
    "z AS (SELECT LocationID, CASE WHEN Zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', "
    "'-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL "
    "ELSE Zone END AS Zone, CASE WHEN Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', "
    "'-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL "
    "ELSE Borough END AS Borough FROM taxi_zones) "
)

DAILY_ZONE_REVENUE_SQL = _GREEN_CLEAN + (
    "SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, COUNT(*) AS trips, "
    "SUM(total_amount) AS revenue FROM g GROUP BY 1, 2")

BOROUGH_DAILY_REVENUE_SQL = _GREEN_CLEAN + (
    "SELECT CAST(g.lpep_pickup_datetime AS DATE) AS pickup_date, z.Borough, COUNT(*) AS trips, "
    "SUM(g.total_amount) AS revenue FROM g JOIN z ON g.PULocationID = z.LocationID GROUP BY 1, 2")

ZONE_PAIR_TRIP_COUNTS_SQL = _GREEN_CLEAN + (
    "SELECT pu.Zone AS pickup_zone, d.Zone AS dropoff_zone, COUNT(*) AS trips FROM g "
    "JOIN z pu ON g.PULocationID = pu.LocationID JOIN z d ON g.DOLocationID = d.LocationID GROUP BY 1, 2")

TRIP_DURATION_BY_DAY_SQL = _GREEN_CLEAN + (
    "SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips, "
    "AVG(epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 60e6 AS avg_minutes, "
    "MIN(epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 60e6 AS min_minutes, "
    "MAX(epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 60e6 AS max_minutes "
    "FROM g GROUP BY 1")

PAYMENT_TYPE_TIPS_SQL = _GREEN_CLEAN + (
    "SELECT payment_type, COUNT(*) AS trips, SUM(tip_amount) AS tip_sum, AVG(tip_amount) AS avg_tip "
    "FROM g GROUP BY 1")

ZONE_DAILY_RANK_SQL = _GREEN_CLEAN + (
    "SELECT * FROM (SELECT pickup_date, PULocationID, trips, "
    "CAST(RANK() OVER (PARTITION BY pickup_date ORDER BY trips DESC) AS INTEGER) AS rank FROM "
    "(SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, COUNT(*) AS trips FROM g "
    "GROUP BY 1, 2)) WHERE rank <= 3")

ROLLING_WEEK_ZONE_TRIPS_SQL = _GREEN_CLEAN + (
    "SELECT d.PULocationID, d.pickup_date, d.trips, "
    "(SELECT SUM(e.trips) FROM (SELECT PULocationID, CAST(lpep_pickup_datetime AS DATE) AS pickup_date, "
    "COUNT(*) AS trips FROM g GROUP BY 1, 2) e WHERE e.PULocationID = d.PULocationID "
    "AND e.pickup_date BETWEEN d.pickup_date - INTERVAL 6 DAY AND d.pickup_date) AS week_trips "
    "FROM (SELECT PULocationID, CAST(lpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips "
    "FROM g GROUP BY 1, 2) d")

FARE_COMPONENT_MISMATCH_SQL = (
    "WITH g AS (SELECT lpep_pickup_datetime, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in (
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
        "total_amount", "congestion_surcharge", "cbd_congestion_fee", "ehail_fee"))
    + " FROM green_trips), c AS (SELECT lpep_pickup_datetime, "
    "(fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL AND tip_amount IS NOT NULL "
    "AND tolls_amount IS NOT NULL AND improvement_surcharge IS NOT NULL AND total_amount IS NOT NULL) AS checked, "
    "abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge "
    "+ coalesce(congestion_surcharge, 0) + coalesce(cbd_congestion_fee, 0) + coalesce(ehail_fee, 0))) AS gap "
    "FROM g) SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, "
    "COUNT(*) FILTER (WHERE checked) AS rows_checked, "
    "COUNT(*) FILTER (WHERE checked AND gap > 0.005) AS rows_mismatched FROM c GROUP BY 1")

UNKNOWN_ZONE_TRIPS_SQL = (
    "SELECT 'pickup' AS role, PULocationID AS location_id, COUNT(*) AS trips FROM green_trips "
    "WHERE PULocationID NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 2 UNION ALL "
    "SELECT 'dropoff' AS role, DOLocationID AS location_id, COUNT(*) AS trips FROM green_trips "
    "WHERE DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 2")

ZONE_TRIP_COVERAGE_SQL = _GREEN_CLEAN + (
    "SELECT z.LocationID, z.Zone, "
    "coalesce((SELECT COUNT(*) FROM g WHERE g.PULocationID = z.LocationID), 0) AS pickups, "
    "coalesce((SELECT COUNT(*) FROM g WHERE g.DOLocationID = z.LocationID), 0) AS dropoffs FROM z")

TABLE_PROFILE_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM green_trips"

ZONE_NAME_CONFLICTS_SQL = _GREEN_CLEAN + (
    "SELECT lower(trim(Zone)) AS normalized_name, list_sort(list(DISTINCT LocationID)) AS location_ids, "
    "COUNT(DISTINCT Zone) AS spellings FROM z WHERE Zone IS NOT NULL GROUP BY 1 "
    "HAVING COUNT(DISTINCT LocationID) >= 2")

PARQUET_SCAN_SQL = "SELECT * FROM green_trips"

# Green trip columns in table order with their types, for the profile statement.
GREEN_COLUMNS = (
    ("VendorID", "bigint"), ("lpep_pickup_datetime", "timestamp_ntz"), ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"), ("RatecodeID", "bigint"), ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"), ("passenger_count", "bigint"), ("trip_distance", "double"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("ehail_fee", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("payment_type", "bigint"), ("trip_type", "bigint"),
    ("congestion_surcharge", "double"), ("cbd_congestion_fee", "double"),
)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, '{kind}' AS data_type, "
    + (f"COUNT(CASE WHEN NOT isnan({name}) THEN 1 END)" if kind == "double" else f"COUNT({name})")
    + " AS non_null_count, COUNT(*) AS row_count FROM green_trips"
    for i, (name, kind) in enumerate(GREEN_COLUMNS)
)
