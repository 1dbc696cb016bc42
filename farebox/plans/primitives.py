"""The single-step building blocks of the trip questions, each runnable on its own.

Every function takes DataFrames and parameters; every runner reads a folder of
tables (green trips and the zone lookup). They are the filters, joins,
aggregates, orderings and conversions the questions compose, kept separately
so each can be checked and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import (
    checked_broadcast,
    first_k,
    in_date_range,
    in_time_range,
    money_sum,
    on_date,
    role_columns,
    top_k,
    ts_literal,
)
from farebox.plans import tables
from farebox.session import work_folder
from farebox.sinks.exports import month_export

PICKUP = "lpep_pickup_datetime"


def project_alias(trips: DataFrame, names: dict[str, str]) -> DataFrame:
    """Select columns under new names (source names resolve whatever their case)."""
    return trips.select(*[F.col(src).alias(dst) for src, dst in names.items()])


def filter_equals(trips: DataFrame, column: str, value) -> DataFrame:
    return trips.where(F.col(column) == F.lit(value))


def filter_threshold(trips: DataFrame, column: str, bound: float, inclusive: bool = True) -> DataFrame:
    """Rows with ``column <= bound`` (or ``< bound`` when not inclusive); NULL drops."""
    c = F.col(column)
    return trips.where(c <= bound if inclusive else c < bound)


def filter_time_range(trips: DataFrame, start: str, end: str, column: str = PICKUP) -> DataFrame:
    return trips.where(in_time_range(column, start, end))


def filter_on_date(trips: DataFrame, day: str, column: str = PICKUP) -> DataFrame:
    return trips.where(on_date(column, day))


def filter_date_range(trips: DataFrame, start: str, end: str, column: str = PICKUP) -> DataFrame:
    return trips.where(in_date_range(column, start, end))


def join_lookup(trips: DataFrame, zone_lookup: DataFrame, role: str = "pu", key: str = "PULocationID") -> DataFrame:
    """Attach one role's zone attributes to each trip (inner: unknown ids drop)."""
    z = checked_broadcast(role_columns(zone_lookup, role, [c for c in zone_lookup.columns if c != "LocationID"]))
    return trips.join(z, F.col(key) == F.col(f"{role}_LocationID"), "inner").drop(f"{role}_LocationID")


def join_two_roles(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Attach the pickup and the drop-off zone names (the lookup in two roles)."""
    return join_lookup(join_lookup(trips, zone_lookup.select("LocationID", "Zone"), "pu", "PULocationID"),
                       zone_lookup.select("LocationID", "Zone"), "do", "DOLocationID")


def filter_dimension(trips: DataFrame, zone_lookup: DataFrame, zone: str) -> DataFrame:
    """Trips whose pickup zone name equals ``zone`` exactly (case and blanks count)."""
    return join_lookup(trips, zone_lookup.select("LocationID", "Zone")).where(F.col("pu_Zone") == zone)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def min_max(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.min(column).alias(f"min_{column}"), F.max(column).alias(f"max_{column}"))


def average(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.avg(column).alias(f"avg_{column}"))


def group_max(df: DataFrame, key, column: str) -> DataFrame:
    return df.groupBy(key).agg(F.max(column).alias(f"max_{column}"))


def group_sum(df: DataFrame, key, column: str) -> DataFrame:
    return df.groupBy(key).agg(money_sum(column).alias(f"sum_{column}"))


def group_count(df: DataFrame, key) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))


def limit_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def timestamp_to_date(df: DataFrame, column: str = PICKUP, name: str = "pickup_date") -> DataFrame:
    return df.withColumn(name, F.to_date(column))


def date_literal_compare(df: DataFrame, since: str = "2025-11-01", column: str = PICKUP) -> DataFrame:
    """Rows at or after the midnight that starts ``since`` (a date text beside a timestamp)."""
    return df.where(F.col(column) >= ts_literal(since))


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)


# Runners over a folder of tables, with the questions' own parameters.

def _green(spark: SparkSession, folder: str) -> DataFrame:
    return tables.green_trips(spark, folder)


def run_project_alias(spark: SparkSession, folder: str) -> DataFrame:
    return project_alias(_green(spark, folder), {"lpep_pickup_datetime": "pickup_time",
                                                 "PULocationID": "pickup_zone_id", "total_amount": "total"})


def run_filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    return filter_equals(_green(spark, folder), "payment_type", 1)


def run_filter_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return filter_threshold(_green(spark, folder), "trip_distance", 1.0, inclusive=True)


def run_filter_time_range(spark: SparkSession, folder: str) -> DataFrame:
    return filter_time_range(_green(spark, folder), "2025-11-01", "2025-12-01")


def run_filter_on_date(spark: SparkSession, folder: str) -> DataFrame:
    return filter_on_date(_green(spark, folder), "2025-11-18")


def run_filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return filter_date_range(_green(spark, folder), "2025-11-01", "2025-12-01")


def run_filter_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return filter_dimension(_green(spark, folder), tables.zones(spark, folder), "Marlow Harbor North")


def run_filter_conjunction(spark: SparkSession, folder: str) -> DataFrame:
    trips = filter_time_range(_green(spark, folder), "2025-11-01", "2025-12-01")
    return filter_threshold(trips, "trip_distance", 1.0)


def run_join_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return join_lookup(_green(spark, folder), tables.zones(spark, folder))


def run_join_two_roles(spark: SparkSession, folder: str) -> DataFrame:
    return join_two_roles(_green(spark, folder), tables.zones(spark, folder))


def run_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    return count_rows(_green(spark, folder))


def run_min_max(spark: SparkSession, folder: str) -> DataFrame:
    return min_max(_green(spark, folder), PICKUP)


def run_average(spark: SparkSession, folder: str) -> DataFrame:
    return average(_green(spark, folder), "trip_distance")


def run_group_max(spark: SparkSession, folder: str) -> DataFrame:
    return group_max(_green(spark, folder), F.to_date(PICKUP).alias("pickup_date"), "trip_distance")


def run_group_sum(spark: SparkSession, folder: str) -> DataFrame:
    joined = join_lookup(_green(spark, folder), tables.zones(spark, folder).select("LocationID", "Zone"))
    return group_sum(joined, F.col("pu_Zone").alias("Zone"), "total_amount")


def run_group_count(spark: SparkSession, folder: str) -> DataFrame:
    return group_count(_green(spark, folder), "PULocationID")


def run_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return top_k(group_count(_green(spark, folder), "PULocationID"), "row_count", 10, ["PULocationID"])


def run_first_k(spark: SparkSession, folder: str) -> DataFrame:
    daily = group_count(_green(spark, folder), F.to_date(PICKUP).alias("pickup_date"))
    return first_k(daily, "pickup_date", 10)


def run_limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return limit_rows(_green(spark, folder), 10)


def run_timestamp_to_date(spark: SparkSession, folder: str) -> DataFrame:
    return timestamp_to_date(_green(spark, folder)).select(PICKUP, "pickup_date")


def run_date_literal_compare(spark: SparkSession, folder: str) -> DataFrame:
    return date_literal_compare(_green(spark, folder))


def run_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Store the green trips as a catalog table, then read every row and column back."""
    name = f"green_taxi_data_{abs(hash(folder)) % 10**8}"
    _green(spark, folder).write.mode("overwrite").option("path", work_folder(spark, "scan")).saveAsTable(name)
    return table_scan(spark, name)


def run_month_export(spark: SparkSession, folder: str, month: int = 11) -> DataFrame:
    """Export the whole green frame for month 11 (the month only selects the file name)."""
    trips = _green(spark, folder).withColumn("month", F.month(PICKUP))
    path = month_export(trips, work_folder(spark, "month_export"), month, "month", only_month=False)
    return spark.read.parquet(path)


# The same results stated as DuckDB SQL over the raw tables as views.

FILTER_EQUALS_SQL = "SELECT * FROM green_trips WHERE payment_type = 1"
FILTER_THRESHOLD_SQL = "SELECT * FROM green_trips WHERE trip_distance <= 1"
FILTER_TIME_RANGE_SQL = (
    "SELECT * FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00' "
    "AND lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'")
FILTER_ON_DATE_SQL = "SELECT * FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2025-11-18'"
FILTER_DATE_RANGE_SQL = (
    "SELECT * FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) >= DATE '2025-11-01' "
    "AND CAST(lpep_pickup_datetime AS DATE) < DATE '2025-12-01'")
FILTER_CONJUNCTION_SQL = FILTER_TIME_RANGE_SQL + " AND trip_distance <= 1"
DATE_LITERAL_COMPARE_SQL = "SELECT * FROM green_trips WHERE lpep_pickup_datetime >= '2025-11-01'"
GROUP_COUNT_SQL = "SELECT PULocationID, COUNT(*) AS row_count FROM green_trips GROUP BY 1"
GROUP_MAX_SQL = (
    "SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, "
    "MAX(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) AS max_trip_distance "
    "FROM green_trips GROUP BY 1")
COUNT_ROWS_SQL = "SELECT COUNT(*) AS row_count FROM green_trips"
MIN_MAX_SQL = ("SELECT MIN(lpep_pickup_datetime) AS min_lpep_pickup_datetime, "
               "MAX(lpep_pickup_datetime) AS max_lpep_pickup_datetime FROM green_trips")
AVERAGE_SQL = ("SELECT AVG(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) "
               "AS avg_trip_distance FROM green_trips")

_ZONES = ("SELECT LocationID, " + ", ".join(
    f"CASE WHEN {c} IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    f"'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE {c} END AS {c}"
    for c in ("Borough", "Zone", "service_zone")) + " FROM taxi_zones")

PROJECT_ALIAS_SQL = ("SELECT lpep_pickup_datetime AS pickup_time, PULocationID AS pickup_zone_id, "
                     "CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total FROM green_trips")
TIMESTAMP_TO_DATE_SQL = ("SELECT lpep_pickup_datetime, CAST(lpep_pickup_datetime AS DATE) AS pickup_date "
                         "FROM green_trips")
TABLE_SCAN_SQL = "SELECT * FROM green_trips"
JOIN_LOOKUP_SQL = (f"SELECT g.*, z.Borough AS pu_Borough, z.Zone AS pu_Zone, z.service_zone AS pu_service_zone "
                   f"FROM green_trips g JOIN ({_ZONES}) z ON g.PULocationID = z.LocationID")
JOIN_TWO_ROLES_SQL = (f"SELECT g.*, p.Zone AS pu_Zone, d.Zone AS do_Zone FROM green_trips g "
                      f"JOIN ({_ZONES}) p ON g.PULocationID = p.LocationID "
                      f"JOIN ({_ZONES}) d ON g.DOLocationID = d.LocationID")
FILTER_DIMENSION_SQL = (f"SELECT g.*, z.Zone AS pu_Zone FROM green_trips g JOIN ({_ZONES}) z "
                        "ON g.PULocationID = z.LocationID WHERE z.Zone = 'Marlow Harbor North'")
GROUP_SUM_SQL = (f"SELECT z.Zone, SUM(CASE WHEN isnan(g.total_amount) THEN NULL ELSE g.total_amount END) "
                 f"AS sum_total_amount FROM green_trips g JOIN ({_ZONES}) z ON g.PULocationID = z.LocationID "
                 "GROUP BY 1")
