"""The four green questions on small hand-built trips with boundary values and odd rows."""

import datetime as dt

import pytest

from farebox.functions.nulls import normalize_nulls
from farebox.plans import green_questions as gq

# Trips and zones made up for the test: boundary times and distances, NULLs,
# an unknown zone id, a shared zone name and a null spelling.
TRIPS = [
    (1, "2025-10-31 23:59:59", 0.5, 1, 2, 5.0, 90.0),
    (2, "2025-11-01 00:00:00", 1.0, 1, 2, 10.0, 2.0),
    (3, "2025-11-14 08:00:00", 99.99, 2, 1, 200.0, 0.0),
    (4, "2025-11-15 08:00:00", 100.0, 2, 1, 300.0, 0.0),
    (5, "2025-11-18 00:00:00", 1.01, 1, 3, 20.0, 7.0),
    (6, "2025-11-18 23:59:59", 0.0, 1, 4, -5.0, 8.0),
    (7, "2025-11-18 12:00:00", None, 3, 1, 9.0, 1.0),
    (8, "2025-11-18 13:00:00", 2.0, 4, 1, 9.0, 1.0),
    (9, "2025-11-18 14:00:00", 3.0, 5, 1, 4.0, 1.0),
    (10, "2025-11-18 15:00:00", 4.0, 99, 1, 999.0, 1.0),
    (11, "2025-11-18 16:00:00", 5.0, None, 1, 999.0, 1.0),
    (12, "2025-11-18 17:00:00", 6.0, 2, 1, None, 1.0),
    (13, "2025-11-30 23:59:59", 0.25, 1, 5, 6.0, None),
    (14, "2025-12-01 00:00:00", 0.75, 1, 2, 7.0, 95.0),
]
ZONES = [(1, "Alpha"), (2, "Beta"), (3, "Twin"), (4, "Twin"), (5, "N/A")]


@pytest.fixture(scope="module")
def trips(spark):
    df = spark.createDataFrame(
        TRIPS, "trip_id long, ts string, trip_distance double, PULocationID long, DOLocationID long, "
               "total_amount double, tip_amount double")
    return df.selectExpr("*", "cast(ts as timestamp_ntz) as lpep_pickup_datetime").drop("ts")


@pytest.fixture(scope="module")
def zones(spark):
    return normalize_nulls(spark.createDataFrame(ZONES, "LocationID long, Zone string"), ["Zone"])


def test_short_trip_count_half_open_and_inclusive_bound(trips):
    assert gq.short_trip_count(trips).first().trip_count == 3


def test_longest_trip_day_strictly_under_cap(trips):
    row = gq.longest_trip_day(trips).first()
    assert (row.pickup_date, row.max_distance) == (dt.date(2025, 11, 14), 99.99)


def test_top_pickup_zones_null_sum_first_and_names_merge(trips, zones):
    got = [tuple(r) for r in gq.top_pickup_zones(trips, zones, day="2025-11-18").collect()]
    assert got == [("Beta", None), ("Twin", 18.0), ("Alpha", 15.0), (None, 4.0)]


def test_top_tip_dropoff_zones_two_roles(trips, zones):
    got = [tuple(r) for r in gq.top_tip_dropoff_zones(trips, zones, pickup_zone="Alpha").collect()]
    assert got == [(None, None), ("Twin", 8.0), ("Beta", 2.0)]


def test_answers_are_numbered_in_answer_order(trips, zones):
    rows = gq.green_question_answers(trips, zones, pickup_zone="Alpha").collect()
    q5 = [(r.rank, r.label) for r in rows if r.question == 5]
    assert q5[0][0] == 1 and [r[0] for r in q5] == list(range(1, len(q5) + 1))
    assert [r.value for r in rows if r.question == 3] == [3.0]


def test_sql_text_reads_quoted_names_as_columns(spark, trips, zones):
    green = trips.withColumnRenamed("trip_id", "VendorID")
    got = gq.run_sql(spark, 'SELECT z."Zone", COUNT(*) AS n FROM green_taxi_data g JOIN zones z '
                            'ON g."PULocationID" = z."LocationID" GROUP BY z."Zone"',
                     {"green_taxi_data": green, "zones": zones}).collect()
    assert len(got) == 4 and {r.Zone for r in got} == {"Alpha", "Beta", "Twin", None}


def test_question_plans_broadcast_lookup_and_take_top_k(spark, sf):
    plan = gq.run_top_tip_dropoff_zones(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 1 or "BroadcastExchange" in plan
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_loaded_table_checks_on_edge_rows(trips):
    from farebox.plans import loaded_checks as lc
    yellow = trips.withColumnRenamed("lpep_pickup_datetime", "tpep_pickup_datetime")
    span = lc.pickup_time_span(yellow).first()
    assert (span.min_pickup, span.max_pickup) == (dt.datetime(2025, 10, 31, 23, 59, 59), dt.datetime(2025, 12, 1))
    assert round(lc.average_trip_distance(yellow).first().avg_distance, 6) == 17.192308
    days = [(r.trip_date.isoformat(), r.num_trips) for r in lc.trips_per_day(yellow).collect()]
    assert days == [("2025-10-31", 1), ("2025-11-01", 1), ("2025-11-14", 1), ("2025-11-15", 1),
                    ("2025-11-18", 8), ("2025-11-30", 1), ("2025-12-01", 1)]
    top = [tuple(r) for r in lc.top_pickup_locations(yellow).collect()]
    assert top == [(1, 6), (2, 3), (3, 1), (4, 1), (5, 1), (99, 1), (None, 1)]
    assert lc.trips_on_date(yellow, "2025-11-18").count() == 8


def test_sql_text_gives_the_revenue_question_answer(spark, sf):
    via_sql = [r.total_sum for r in gq.run_sql_query(spark, sf).collect()]
    direct = [r.total_sum for r in gq.run_top_pickup_zones(spark, sf).collect()]
    assert len(via_sql) == len(direct)
    for a, b in zip(via_sql, direct):
        assert (a is None and b is None) or abs(a - b) < 1e-6


def test_answers_print_each_question_and_result(trips, zones, capsys):
    gq.green_question_answers(trips, zones, verbose=True, pickup_zone="Alpha").collect()
    out = capsys.readouterr().out
    for number in (3, 4, 5, 6):
        assert f"Question {number}:" in out
    assert "Twin" in out and "trip_count" in out
