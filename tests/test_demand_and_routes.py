"""Forecasts, level changes, routes, kept totals and published tables on small rows made up for the tests."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.jobs import month_totals, unified_trips
from farebox.operators import routes, series
from farebox.operators.ordered import lower_median, next_value, running_totals
from farebox.plans import tables, timelines
from farebox.sinks.tables import publish_table

TRIP = "PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, total_amount double"


def _time(minute):
    return dt.datetime(2021, 1, 1) + dt.timedelta(minutes=minute)


@pytest.fixture(scope="module")
def trips(spark):
    rng = random.Random(6)
    rows = [(rng.choice([None, 1, 1, 1, 2, 3, 4, 264]), rng.choice([None, 1, 2, 3, 4, 5]), _time(a := rng.randrange(6000)), _time(a + rng.choice([-5, 0, 7, 9, 30, 200, 4000])),
             rng.choice([None, 5.0, 7.5, -2.0])) for _ in range(500)]
    rows += [(1, 2, None, _time(5), 1.0), (1, 2, _time(5), None, None), (9, 1, _time(1440 * 3 - 5), _time(1440 * 9), 3.0)]
    return spark.createDataFrame(rows, TRIP)


def test_peaks_count_trips_that_run_into_a_date(trips):
    rows = [(r.tpep_pickup_datetime, r.tpep_dropoff_datetime) for r in trips.collect() if None not in r[2:4] and r.tpep_dropoff_datetime > r.tpep_pickup_datetime]
    want = {}
    for day in range(15):
        start = _time(1440 * day)
        moments = [start, *(p for p, _ in rows if p.date() == start.date())]
        n, at = max((sum(p <= m < d for p, d in rows), -(m - start)) for m in moments)
        if n:
            want[start.date()] = (n, start - at)
    assert {r.trip_date: (r.peak_trips, r.peak_at) for r in timelines.peak_trips_under_way(trips).collect()} == want
    assert dt.date(2021, 1, 8) in want and timelines.peak_trips_under_way(trips.limit(0)).count() == 0


def test_totals_and_neighbours_cross_ranges(spark):
    rng = random.Random(1)
    rows = [(g, t, rng.randrange(5), t if rng.random() < 0.2 else None) for g in "ab" for t in sorted(rng.sample(range(1000), 300))]
    df = spark.createDataFrame(rows, "g string, t int, n int, mark int")
    totals = running_totals(df, ["n"], "t", F.floor(F.col("t") / 50), ["g"]).collect()
    assert {(r.g, r.t): r.n for r in totals} == {(g, t): sum(r[2] for r in rows if r[0] == g and r[1] <= t) for g, t, _, _ in rows}
    later = next_value(df, "mark", "later", "t", F.floor(F.col("t") / 50), ["g"]).collect()
    assert {(r.g, r.t): r.later for r in later} == {(g, t): min((r[3] for r in rows if r[0] == g and r[1] > t and r[3] is not None), default=None) for g, t, _, _ in rows}
    medians = lower_median(df, "mark", "middle", ["g"], F.col("n")).collect()
    spread = {g: sorted(r[3] for r in rows if r[0] == g and r[3] is not None for _ in range(r[2])) for g in "ab"}
    assert {r.g: r.middle for r in medians} == {g: v[(len(v) - 1) // 2] for g, v in spread.items()}


def test_next_values_are_kept_from_row_to_row(spark):
    """A window over all following rows looks at each of them again for every row of a range."""
    df = spark.range(10).select(F.lit("a").alias("g"), F.col("id").alias("t"), F.col("id").alias("mark"))
    plan = next_value(df, "mark", "later", "t", F.floor(F.col("t") / 5), ["g"])._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def _least_cuts(x, shortest):
    """All ways to cut a series, by their cost, then the number and places of the cuts."""
    price = 3 * math.log(len(x)) * np.mean(np.diff(x) ** 2) / 2
    ways = []
    for k in range(len(x) // shortest):
        for cuts in itertools.combinations(range(shortest, len(x) - shortest + 1), k):
            parts = [x[a:b] for a, b in zip([0, *cuts], [*cuts, len(x)])]
            if all(len(p) >= shortest for p in parts):
                ways.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * k, 6), k, cuts))
    return list(min(ways)[2])


def test_level_changes_match_all_ways_to_cut():
    rng = np.random.default_rng(3)
    for _ in range(60):
        x = np.concatenate([rng.poisson(level, n) for level, n in zip(rng.choice([0, 1, 5, 20], 3), rng.integers(1, 9, 3))])
        if len(x) > 2 and np.diff(x).any():
            assert series.level_changes(x, 3) == _least_cuts(x, 3), x.tolist()
    assert series.level_changes([4] * 40, 14) == [] and series.level_changes([], 14) == []
    assert series.level_changes([0, 1] * 10 + [40, 41] * 10, 14) == [20]


def test_forecast_beats_a_constant_and_ignores_later_pickups(spark, sf):
    yellow, zones = tables.yellow_trips(spark, sf), tables.zones(spark, sf)
    rows = series.zone_demand_forecast(yellow, zones).collect()
    assert len(rows) == len({(r.LocationID, r.week_start) for r in rows}) == 265 * 4 and min(r.forecast_pickups for r in rows) >= 0
    known = yellow.where("tpep_pickup_datetime >= '2021-01-04' and tpep_pickup_datetime < '2021-05-03'")
    constant = known.join(zones, known.PULocationID == zones.LocationID).count() / 265 / 17
    error = lambda forecast: math.sqrt(np.mean([(forecast(r) - r.actual_pickups) ** 2 for r in rows]))
    assert error(lambda r: r.forecast_pickups) <= 0.8 * error(lambda r: constant)
    before = {(r.LocationID, r.week_start): r.forecast_pickups for r in series.zone_demand_forecast(known, zones).collect()}
    assert before == pytest.approx({(r.LocationID, r.week_start): r.forecast_pickups for r in rows})
    assert all(r.forecast_pickups == 0 for r in series.zone_demand_forecast(yellow.limit(0), zones).collect())


def test_fastest_routes_match_stepwise_relaxation(spark, trips):
    zones = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 264)], "LocationID long")
    lasts = {}
    for r in trips.collect():
        if None not in r[:4] and r[3] > r[2] and r[0] != r[1] and r[0] in (1, 2, 3, 4):
            lasts.setdefault((r[0], r[1]), []).append((r[3] - r[2]).total_seconds())
    direct = {k: sorted(v)[(len(v) - 1) // 2] for k, v in lasts.items()}
    best = {k: (v, 1) for k, v in direct.items()}
    for _ in range(6):
        for (a, b), (s, n) in list(best.items()):
            for (c, d), more in direct.items():
                if b == c and a != d:
                    best[a, d] = min(best.get((a, d), (math.inf, 0)), (s + more, n + 1))
    got = {(r.from_zone, r.to_zone): (r.direct_seconds, r.fastest_seconds, r.links) for r in routes.fastest_zone_routes(trips, zones).collect()}
    assert got == {k: (direct.get(k), *v) for k, v in best.items()}
    assert routes.fastest_zone_routes(trips.limit(0), zones).count() == 0


def test_a_long_way_round_wins(spark):
    links = spark.createDataFrame([(i, i + 1, 1.0) for i in range(12)] + [(0, 12, 50.0), (0, 6, 6.0)], "from_zone long, to_zone long, seconds double")
    got = {(r.from_zone, r.to_zone): (r.seconds, r.links) for r in routes.fastest_routes(links).collect()}
    assert got[0, 12] == (12.0, 7) and got[0, 6] == (6.0, 1) and got[3, 9] == (6.0, 6) and (5, 2) not in got


def test_a_new_delivery_replaces_only_its_file(spark, trips, tmp_path):
    location = str(tmp_path / "totals")
    one, other = trips.where("PULocationID = 1"), trips.where("PULocationID is null or PULocationID != 1")
    month_totals.record_delivery(one.limit(9), location, "a", 1)
    month_totals.record_delivery(other, location, "b", 1)
    month_totals.record_delivery(one, location, "a", 2)
    month_totals.record_delivery(one, location, "a", 2)  # as after a crash that hid the first success
    got = month_totals.current_totals(spark, location).collect()
    rows = [r for r in trips.collect() if r.tpep_pickup_datetime]
    paid = sorted(r.total_amount for r in rows if r.total_amount is not None)
    assert [r.pickup_month for r in got] == ["2021-01"] and got[0].trips == len(rows) and got[0].revenue == pytest.approx(sum(paid))
    assert got[0].routes == len({(r[0], r[1]) for r in rows if None not in r[:2]})
    assert sum(x < got[0].median_total for x in paid) <= 0.51 * len(paid) >= sum(x > got[0].median_total for x in paid)
    month_totals.record_delivery(one.limit(0), location, "a", 3)
    month_totals.record_delivery(trips.limit(0), location, "b", 3)
    assert month_totals.current_totals(spark, location).count() == 0


def test_months_without_amounts_have_no_revenue_or_median(spark, trips, tmp_path):
    month_totals.record_delivery(trips.withColumn("total_amount", F.lit(None).cast("double")), str(tmp_path / "t"), "a", 1)
    row = month_totals.current_totals(spark, str(tmp_path / "t")).first()
    assert row.trips > 0 and row.revenue is None and row.median_total is None


def test_publishing_replaces_the_earlier_table_at_once(spark, sf):
    first = publish_table(spark.range(3), "published_numbers")
    before = spark.table("published_numbers")
    second = publish_table(spark.range(5), "published_numbers")
    assert before.count() == 3 and spark.table("published_numbers").count() == 5 and first != second
    with pytest.raises(Exception):
        publish_table(spark.range(2).select(F.raise_error(F.lit("stopped")).alias("id")), "published_numbers")
    assert spark.table("published_numbers").count() == 5


def test_unified_table_keeps_one_row_a_trip(spark, sf):
    yellow, green, zones = tables.yellow_trips(spark, sf), tables.green_trips(spark, sf), tables.zones(spark, sf)
    few = yellow.limit(50)
    stored = unified_trips.store_unified_trips(few.union(few), green.limit(0), zones, "unified_trips_test")
    assert stored.count() == few.drop("source_file").distinct().count() and stored.columns == list(unified_trips.COLUMNS)
    assert unified_trips.store_unified_trips(few.limit(0), green.limit(0), zones, "unified_trips_test").count() == 0
