"""Reports that follow yellow trips through time: trips under way together, waits between trips, cabs needed and cabs shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.ordered import gap_runs, lower_median, next_value, running_totals
from farebox.plans import tables
from farebox.plans.feed_quality import distinct_trips
from farebox.plans.yellow_reports import typed_sql
from farebox.schemas import YELLOW_COLUMNS
from farebox.session import materialize

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
#: Two parties can share a cab if they leave at most so many minutes apart.
SHARING_MINUTES = 5


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """For every date on which a trip is under way: the most at one moment, and the earliest moment with that many.

    A trip counts from its pickup to just before its drop-off, on every date it touches.
    Pickups add one and drop-offs take one away; trips are reduced to the change at each
    distinct moment, and the changes are added up hour by hour. A change of 0 at every
    midnight lets a date start with the trips that run into it.
    """
    changes = (trips.where(F.col(DROPOFF) > F.col(PICKUP))
               .select(F.explode(F.array(F.struct(F.col(PICKUP).alias("moment"), F.lit(1).alias("trips")),
                                         F.struct(F.col(DROPOFF).alias("moment"), F.lit(-1).alias("trips")))).alias("c"))
               .groupBy("c.moment").agg(F.sum("c.trips").alias("trips")))
    changes = materialize(changes, "trip-changes")
    dates = changes.agg(F.min(F.to_date("moment")).alias("first"), F.max(F.to_date("moment")).alias("last"))
    midnights = dates.select(F.explode(F.sequence("first", "last")).alias("date")).select(F.col("date").cast("timestamp_ntz").alias("moment"), F.lit(0).cast("long").alias("trips"))
    changes = changes.union(midnights).groupBy("moment").agg(F.sum("trips").alias("trips"))
    under_way = running_totals(changes, ["trips"], "moment", F.struct(F.to_date("moment"), F.hour("moment")))
    return (under_way.groupBy(F.to_date("moment").alias("trip_date"))
            .agg(F.max("trips").alias("peak_trips"), F.min_by("moment", F.struct(-F.col("trips"), "moment")).alias("peak_at"))
            .where("peak_trips > 0"))


def next_pickup_after_dropoff(trips: DataFrame) -> DataFrame:
    """Per zone and hour of day of a drop-off: how many drop-offs, how many with a later pickup there, and the median wait for it.

    Pickups and drop-offs are reduced to one row for each zone and moment. A zone is searched
    day by day, so a busy one is spread over many tasks.
    """
    pickups = trips.select(F.col("PULocationID").alias("LocationID"), F.col(PICKUP).alias("moment"), F.lit(0).alias("dropoffs"), F.col(PICKUP).alias("pickup"))
    dropoffs = trips.select(F.col("DOLocationID").alias("LocationID"), F.col(DROPOFF).alias("moment"), F.lit(1).alias("dropoffs"),
                            F.lit(None).cast("timestamp_ntz").alias("pickup"))
    moments = (pickups.union(dropoffs).where("LocationID is not null and moment is not null")
               .groupBy("LocationID", "moment").agg(F.sum("dropoffs").alias("dropoffs"), F.max("pickup").alias("pickup")))
    followed = next_value(materialize(moments, "moments"), "pickup", "next_pickup", "moment", F.to_date("moment"), ["LocationID"])
    waits = materialize(followed.where("dropoffs > 0").select(
        "LocationID", F.hour("moment").alias("dropoff_hour"), F.expr("timestampdiff(MICROSECOND, moment, next_pickup) / 1000000D").alias("wait"), "dropoffs"), "waits")
    hour = ["LocationID", "dropoff_hour"]
    medians = lower_median(waits, "wait", "median_wait_seconds", hour, F.col("dropoffs"))
    counts = waits.groupBy(*hour).agg(F.sum("dropoffs").alias("dropoffs"),
                                      F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("dropoffs"))), F.lit(0)).alias("followed"))
    return counts.join(medians, hour, "left")


def cabs_needed_at_midnight(trips: DataFrame) -> DataFrame:
    """Per zone and date: pickups, drop-offs, and the fewest free cabs at 00:00 with which every pickup finds one.

    A drop-off leaves a free cab in its zone, also for a pickup at the same moment; cabs of the
    day before do not count. What is needed is the most by which pickups ever lead drop-offs.
    That lead is followed within each hour; a date then adds up its hours, so a busy zone is
    spread over many tasks.
    """
    moments = (trips.select(F.explode(F.array(
        F.struct(F.col("PULocationID").alias("LocationID"), F.col(PICKUP).alias("moment"), F.lit(1).alias("pickups"), F.lit(0).alias("dropoffs")),
        F.struct(F.col("DOLocationID").alias("LocationID"), F.col(DROPOFF).alias("moment"), F.lit(0).alias("pickups"), F.lit(1).alias("dropoffs")))).alias("e"))
        .select("e.*").where("LocationID is not null and moment is not null")
        .groupBy("LocationID", F.to_date("moment").alias("service_date"), F.hour("moment").alias("hour"), "moment")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")))
    day, lead = ["LocationID", "service_date"], F.sum(F.col("pickups") - F.col("dropoffs"))
    upto = Window.partitionBy(*day, "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    hours = moments.withColumn("lead", lead.over(upto)).groupBy(*day, "hour").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.max("lead").alias("most"))
    earlier = Window.partitionBy(*day).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.withColumn("most", F.col("most") + F.coalesce(lead.over(earlier), F.lit(0))).groupBy(*day).agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.greatest(F.max("most"), F.lit(0)).alias("cabs_needed"))


def shareable_trips(trips: DataFrame, minutes: int = SHARING_MINUTES) -> DataFrame:
    """Per route: trips, and how many would be saved if as many pairs as possible had shared a cab.

    Two trips of a route can share if their pickups are at most ``minutes`` apart. Where each
    pickup follows the one before that closely, neighbours pair up and at most one trip is left
    over, which no other choice of pairs can better.
    """
    route, micros = ["PULocationID", "DOLocationID"], F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {PICKUP})")
    pickups = (trips.where(" and ".join(f"{c} is not null" for c in (*route, PICKUP)))
               .groupBy(*route, micros.alias("at")).agg(F.count("*").alias("trips")))
    runs = gap_runs(pickups, "trips", "at", minutes * 60_000_000, F.floor(F.col("at") / 3_600_000_000), route)
    return runs.groupBy(*route).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("saved_trips"))


def run_peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    return peak_trips_under_way(tables.yellow_trips(spark, folder))


def run_next_pickup_after_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    return next_pickup_after_dropoff(tables.yellow_trips(spark, folder))


def run_cabs_needed_at_midnight(spark: SparkSession, folder: str) -> DataFrame:
    return cabs_needed_at_midnight(distinct_trips(tables.yellow_lines(spark, folder), ["PULocationID", "DOLocationID", PICKUP, DROPOFF]))


def run_shareable_trips(spark: SparkSession, folder: str) -> DataFrame:
    return shareable_trips(distinct_trips(tables.yellow_lines(spark, folder), ["PULocationID", "DOLocationID", PICKUP]))


_TIMES_SQL = f"WITH y AS (SELECT {', '.join(typed_sql(c) for c in (PICKUP, DROPOFF, 'PULocationID', 'DOLocationID'))} FROM yellow_trips_raw), "

PEAK_TRIPS_UNDER_WAY_SQL = _TIMES_SQL + f"""
t AS (SELECT {PICKUP} AS p, {DROPOFF} AS d FROM y WHERE {DROPOFF} > {PICKUP}),
days AS (SELECT CAST(unnest(generate_series(MIN(p)::DATE, MAX(d)::DATE, INTERVAL 1 DAY)) AS TIMESTAMP) AS m FROM t),
e AS (SELECT p AS m, 1 AS c FROM t UNION ALL SELECT d, -1 FROM t UNION ALL SELECT m, 0 FROM days),
n AS (SELECT m, SUM(SUM(c)) OVER (ORDER BY m) AS n FROM e GROUP BY m),
top AS (SELECT m::DATE AS trip_date, MAX(n) AS peak FROM n GROUP BY 1 HAVING MAX(n) > 0)
SELECT trip_date, CAST(peak AS BIGINT) AS peak_trips, MIN(m) AS peak_at FROM top JOIN n ON n.m::DATE = trip_date AND n.n = peak GROUP BY ALL"""

NEXT_PICKUP_AFTER_DROPOFF_SQL = _TIMES_SQL + f"""
p AS (SELECT DISTINCT PULocationID AS z, {PICKUP} AS t FROM y WHERE PULocationID IS NOT NULL AND {PICKUP} IS NOT NULL),
d AS (SELECT DOLocationID AS z, {DROPOFF} AS t FROM y WHERE DOLocationID IS NOT NULL AND {DROPOFF} IS NOT NULL),
w AS (SELECT d.z, CAST(hour(d.t) AS INTEGER) AS h, epoch(p.t - d.t) AS wait FROM d ASOF LEFT JOIN p ON d.z = p.z AND d.t < p.t)
SELECT z AS LocationID, h AS dropoff_hour, COUNT(*) AS dropoffs, COUNT(wait) AS followed, quantile_disc(wait, 0.5) AS median_wait_seconds FROM w GROUP BY 1, 2"""


_DISTINCT_SQL = _TIMES_SQL.replace("FROM yellow_trips_raw", f"FROM (SELECT DISTINCT {', '.join(YELLOW_COLUMNS)} FROM yellow_trips_raw)")

CABS_NEEDED_AT_MIDNIGHT_SQL = _DISTINCT_SQL + f"""
e AS (SELECT PULocationID AS z, {PICKUP} AS m, 1 AS p, 0 AS d FROM y UNION ALL SELECT DOLocationID, {DROPOFF}, 0, 1 FROM y),
n AS (SELECT z, m, SUM(p) AS p, SUM(d) AS d, SUM(SUM(p - d)) OVER (PARTITION BY z, m::DATE ORDER BY m) AS lead FROM e WHERE z IS NOT NULL AND m IS NOT NULL GROUP BY z, m)
SELECT z AS LocationID, m::DATE AS service_date, CAST(SUM(p) AS BIGINT) AS pickups, CAST(SUM(d) AS BIGINT) AS dropoffs, CAST(GREATEST(MAX(lead), 0) AS BIGINT) AS cabs_needed
FROM n GROUP BY 1, 2"""

SHAREABLE_TRIPS_SQL = _DISTINCT_SQL + f"""
t AS (SELECT PULocationID AS a, DOLocationID AS b, {PICKUP} AS m FROM y WHERE a IS NOT NULL AND b IS NOT NULL AND m IS NOT NULL),
g AS (SELECT *, CASE WHEN m - LAG(m) OVER (PARTITION BY a, b ORDER BY m) > INTERVAL {SHARING_MINUTES} MINUTE THEN 1 ELSE 0 END AS starts FROM t),
r AS (SELECT a, b, SUM(starts) OVER (PARTITION BY a, b ORDER BY m) AS run FROM g),
n AS (SELECT a, b, COUNT(*) AS n FROM r GROUP BY a, b, run)
SELECT a AS PULocationID, b AS DOLocationID, CAST(SUM(n) AS BIGINT) AS trips, CAST(SUM(n // 2) AS BIGINT) AS saved_trips FROM n GROUP BY 1, 2"""
