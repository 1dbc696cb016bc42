"""One stored table of all trips, yellow and green, each held once however often it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import checked_broadcast, dealt
from farebox.plans import tables
from farebox.plans.yellow_reports import NULL_SPELLINGS_SQL, typed_sql
from farebox.schemas import YELLOW_COLUMNS
from farebox.sinks.tables import publish_table

#: The table's columns in order; the names of both zones are added next to their ids.
COLUMNS = (
    "fleet", "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "pickup_zone", "DOLocationID", "dropoff_zone", "payment_type", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge", "cbd_congestion_fee",
)


def unify_trips(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """The distinct trips of both fleets with zone names; a NULL equals a NULL.

    Rows are dealt by all their columns and made distinct before the names are joined, so repeated deliveries never reach the
    join, and no single value can gather many rows in one task. Only one
    name of a repeated zone id is used, the first in order.
    """
    own_times = lambda df, prefix: df.withColumnsRenamed({f"{prefix}_pickup_datetime": "pickup_datetime", f"{prefix}_dropoff_datetime": "dropoff_datetime"})
    feeds = [own_times(yellow, "tpep").withColumn("fleet", F.lit("yellow")), own_times(green, "lpep").withColumn("fleet", F.lit("green"))]
    stored = [c for c in COLUMNS if c not in ("pickup_zone", "dropoff_zone")]
    both = feeds[0].drop("source_file").unionByName(feeds[1], allowMissingColumns=True).select(*stored)
    both = dealt(both, *stored).distinct()
    names = zones.groupBy("LocationID").agg(F.min("Zone").alias("zone"))
    for key, name in (("PULocationID", "pickup_zone"), ("DOLocationID", "dropoff_zone")):
        both = both.join(checked_broadcast(names.select(F.col("LocationID").alias(key), F.col("zone").alias(name))), key, "left")
    return both.select(*COLUMNS)


def store_unified_trips(yellow: DataFrame, green: DataFrame, zones: DataFrame, table: str = "unified_trips") -> DataFrame:
    """Store all distinct trips under the name ``table``, in place of what an earlier run stored there, and read them back."""
    publish_table(unify_trips(yellow, green, zones), table)
    return yellow.sparkSession.table(table)


def run_unified_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    return store_unified_trips(tables.yellow_trips(spark, folder), tables.green_trips(spark, folder), tables.zones(spark, folder))


_NUMBERS = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
            "congestion_surcharge", "cbd_congestion_fee")
_GREEN = {"fleet": "'green'", "pickup_datetime": "lpep_pickup_datetime", "dropoff_datetime": "lpep_dropoff_datetime"} | {
    c: f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" for c in _NUMBERS}
_YELLOW = {"fleet": "'yellow'", "pickup_datetime": "tpep_pickup_datetime", "dropoff_datetime": "tpep_dropoff_datetime"} | {
    c: "NULL" for c in ("trip_type", "ehail_fee", "cbd_congestion_fee")}
_OWN = [c for c in COLUMNS if c not in ("pickup_zone", "dropoff_zone")]

UNIFIED_TRIPS_SQL = f"""
WITH y AS (SELECT {', '.join(typed_sql(c) for c in YELLOW_COLUMNS)} FROM yellow_trips_raw),
z AS (SELECT LocationID, MIN(CASE WHEN Zone IN ({NULL_SPELLINGS_SQL}) THEN NULL ELSE Zone END) AS name FROM taxi_zones GROUP BY 1),
b AS (SELECT {', '.join(f"{_YELLOW.get(c, c)} AS {c}" for c in _OWN)} FROM y UNION SELECT {', '.join(f"{_GREEN.get(c, c)} AS {c}" for c in _OWN)} FROM green_trips)
SELECT {', '.join({'pickup_zone': 'p.name AS pickup_zone', 'dropoff_zone': 'd.name AS dropoff_zone'}.get(c, c) for c in COLUMNS)}
FROM b LEFT JOIN z p ON p.LocationID = PULocationID LEFT JOIN z d ON d.LocationID = DOLocationID"""
