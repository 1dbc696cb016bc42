"""The trip questions on a second, differently shaped dataset: trips and zones derived
from the events and nation tables (made-up shapes for the test: NULL distances,
unmatched ids, a shared zone name and a NULL zone name)."""

import datetime as dt

import pytest

from farebox.plans import green_questions as gq
from farebox.plans import loaded_checks as lc

TRIPS_SQL = """
SELECT event_id AS trip_id, ts AS tpep_pickup_datetime,
       CASE WHEN event_id % 97 = 0 THEN NULL ELSE value END AS trip_distance,
       user_id % 26 AS PULocationID, event_id % 27 AS DOLocationID,
       CAST(event_id * 7919 % 10007 AS DOUBLE) / 100 AS total_amount,
       CAST(event_id * 104729 % 5003 AS DOUBLE) / 100 AS tip_amount
FROM events
"""
ZONES_SQL = """
SELECT CAST(n_nationkey AS BIGINT) AS LocationID,
       CASE n_nationkey WHEN 13 THEN NULL WHEN 12 THEN 'NATION_11' ELSE n_name END AS Zone
FROM nation
"""
PICKUP = "tpep_pickup_datetime"

EXPECTED = {
    "sf0.001": dict(q1=4, q2=(dt.date(2024, 1, 7), 99.87), q3=("NATION_10", 296.53), q4=("NATION_6", 47.86),
                    q8=50.186491, q9=(dt.date(2024, 1, 1), 33), q10=(14, 88), q11=36),
    "sf0.01": dict(q1=71, q2=(dt.date(2024, 1, 30), 99.93), q3=("NATION_11", 1153.0), q4=("NATION_18", 48.99),
                   q8=49.657181, q9=(dt.date(2024, 1, 1), 364), q10=(15, 442), q11=356),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_questions_on_events_and_nations(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    spark.read.parquet(f"{folder}/events.parquet").createOrReplaceTempView("events")
    spark.read.parquet(f"{folder}/nation.parquet").createOrReplaceTempView("nation")
    trips, zones = spark.sql(TRIPS_SQL), spark.sql(ZONES_SQL)
    want = EXPECTED[scale]
    start, end, day = "2024-01-08", "2024-01-22", "2024-01-18"
    assert gq.short_trip_count(trips, start, end, 1, pickup=PICKUP).first().trip_count == want["q1"]
    assert tuple(gq.longest_trip_day(trips, pickup=PICKUP).first()) == want["q2"]
    q3 = gq.top_pickup_zones(trips, zones, day=day, pickup=PICKUP).first()
    assert (q3.Zone, round(q3.total_sum, 2)) == want["q3"]
    q4 = gq.top_tip_dropoff_zones(trips, zones, "NATION_7", start, end, pickup=PICKUP).first()
    assert (q4.dropoff_zone, q4.max_tip) == want["q4"]
    assert round(lc.average_trip_distance(trips).first().avg_distance, 6) == want["q8"]
    assert tuple(lc.trips_per_day(trips).first()) == want["q9"]
    assert tuple(lc.top_pickup_locations(trips).first()) == want["q10"]
    assert lc.trips_on_date(trips, day).count() == want["q11"]
