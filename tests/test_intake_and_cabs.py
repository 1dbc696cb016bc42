"""Monthly intake, restated months, cabs needed and cabs shared, on small rows made up for the tests."""

import datetime as dt
import random
import uuid

import pytest

from farebox.jobs import intake
from farebox.plans import timelines
from farebox.plans.feed_quality import pickup_month_restatements
from farebox.schemas import YELLOW_COLUMNS

TRIP = "PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def _file(month):
    return f"yellow_tripdata_{month}.csv.gz"


def _lines(spark, rows):
    """Feed lines from (month, changed fields); other fields are empty."""
    return spark.createDataFrame([(_file(month), *(fields.get(c, "") for c in YELLOW_COLUMNS)) for month, fields in rows],
                                 ", ".join(f"{c} string" for c in ("source_file", *YELLOW_COLUMNS)))


def _trips(spark, seed):
    rng = random.Random(seed)
    at = lambda: dt.datetime(2021, 1, 1) + dt.timedelta(seconds=rng.randrange(0, 3 * 86400, 50))
    return spark.createDataFrame([(rng.choice([None, 1, 1, 1, 2, 264]), rng.choice([None, 1, 2, 3]), rng.choice([at(), at(), at(), None]), rng.choice([at(), at(), None]))
                                  for _ in range(2500)], TRIP)


def test_every_pickup_finds_a_cab_and_fewer_would_not_do(spark):
    trips = _trips(spark, 4)
    days = {}
    for r in trips.collect():
        for zone, moment, pickup in ((r[0], r[2], True), (r[1], r[3], False)):
            if zone is not None and moment is not None:
                days.setdefault((zone, moment.date()), []).append((moment, pickup))

    def served(events, cabs):
        for _, pickup in sorted(events):  # at one moment drop-offs come first
            cabs += -1 if pickup else 1
            if cabs < 0:
                return False
        return True

    got = {(r.LocationID, r.service_date): r for r in timelines.cabs_needed_at_midnight(trips).collect()}
    assert got.keys() == days.keys()
    for key, events in days.items():
        r = got[key]
        assert (r.pickups, r.dropoffs) == (sum(p for _, p in events), sum(not p for _, p in events))
        assert served(events, r.cabs_needed) and (r.cabs_needed == 0 or not served(events, r.cabs_needed - 1))
    assert timelines.cabs_needed_at_midnight(trips.limit(0)).count() == 0


def _most_pairs(times):
    """The most pairs at most five minutes apart, by trying for each trip to leave it alone or pair it with any later one."""
    if not times:
        return 0
    first, rest = times[0], times[1:]
    return max([_most_pairs(rest)] + [1 + _most_pairs(rest[:i] + rest[i + 1:]) for i, t in enumerate(rest) if t - first <= dt.timedelta(minutes=5)])


def test_no_choice_of_pairs_saves_more_trips(spark):
    rng = random.Random(8)
    times = {(1, z): sorted(dt.datetime(2021, 1, 1, 23, 40) + dt.timedelta(seconds=rng.randrange(0, 2400, 60)) for _ in range(rng.randrange(1, 8))) for z in range(40)}
    rows = [(*route, t, None) for route, own in times.items() for t in own] + [(None, 1, times[1, 0][0], None), (1, None, times[1, 0][0], None), (1, 0, None, None)]
    got = {(r[0], r[1]): (r.trips, r.saved_trips) for r in timelines.shareable_trips(spark.createDataFrame(rows, TRIP)).collect()}
    assert got == {route: (len(own), _most_pairs(own)) for route, own in times.items()}


def test_a_trip_counts_in_the_first_file_that_held_it(spark):
    a, b = ({"tpep_pickup_datetime": f"2021-01-0{d} 10:00:00", "total_amount": fare} for d, fare in ((1, "5.5"), (2, "N/A")))
    stray = {"tpep_pickup_datetime": "2088-05-01 00:00:00", "total_amount": "-2"}
    rows = [("2021-02", a), ("2021-01", a), ("2021-01", a), ("2021-02", b), ("2021-03", b), ("2021-03", stray), ("2021-03", {"total_amount": "9"}), ("2021-03", a | {"total_amount": "5.50"})]
    got = {tuple(r) for r in pickup_month_restatements(_lines(spark, rows)).collect()}
    assert got == {("2021-01", _file("2021-01"), 1, 5.5, 1, 5.5), ("2021-01", _file("2021-02"), 1, None, 2, 5.5), ("2021-01", _file("2021-03"), 1, 5.5, 3, 11.0),
                   ("2088-05", _file("2021-03"), 1, -2.0, 1, -2.0)}


@pytest.fixture()
def feed():
    return f"feed_{uuid.uuid4().hex[:8]}"


def _state(spark, feed):
    stored = [intake.finished_rows(spark, feed, t).drop("intake") for t in ("trips", "quarantine")]
    return [sorted(map(str, df.collect())) for df in (*stored, spark.table(f"{feed}_files").drop("intake"))]


ROWS = [("2021-01", {"VendorID": "1"}), ("2021-01", {"VendorID": "1.0"}), ("2021-01", {"VendorID": "one"}), ("2021-01", {}), ("2021-01", {"passenger_count": "1"}),
        ("2021-02", {"VendorID": "1", "extra": "NaN"}), ("2021-02", {"extra": "-0.0"}), ("2021-02", {"extra": "0"}), ("2021-02", {"extra": "NULL"}),
        ("2021-03", {"VendorID": "2021-13-01"}), ("2021-03", {"tpep_pickup_datetime": "2021-02-30 00:00:00"})]


def test_intake_accounts_for_every_line(spark, feed):
    got = {tuple(r) for r in intake.take_in_months(_lines(spark, ROWS), feed).collect()}
    assert got == {(_file("2021-01"), 5, 1, 0, 3, 1, 3), (_file("2021-02"), 4, 0, 2, 1, 1, 4), (_file("2021-03"), 2, 2, 0, 0, 0, 4)}
    assert intake.finished_rows(spark, feed, "trips").count() == 4
    bad = {(r.source_file, r.bad_column, r.bad_value) for r in intake.finished_rows(spark, feed, "quarantine").collect()}
    assert bad == {(_file("2021-01"), "VendorID", "one"), (_file("2021-03"), "VendorID", "2021-13-01"), (_file("2021-03"), "tpep_pickup_datetime", "2021-02-30 00:00:00")}


def test_taking_files_in_again_changes_nothing(spark, feed):
    lines = _lines(spark, ROWS)
    intake.take_in_months(lines, feed)
    before = _state(spark, feed)
    intake.take_in_months(lines, feed)
    assert _state(spark, feed) == before and spark.table(f"{feed}_trips").count() == 4


def test_a_stopped_intake_is_repeated_without_loss(spark, feed, monkeypatch):
    lines = _lines(spark, ROWS)
    append = intake.append_table

    def stop_before_files(df, table):
        if table.endswith("_files"):
            raise KeyboardInterrupt
        append(df, table)

    monkeypatch.setattr(intake, "append_table", stop_before_files)
    with pytest.raises(KeyboardInterrupt):
        intake.take_in_months(lines, feed)
    assert _state(spark, feed) == [[], [], []]
    monkeypatch.undo()
    intake.take_in_months(lines, feed)
    whole = f"{feed}_whole"
    intake.take_in_months(lines, whole)
    assert _state(spark, feed) == _state(spark, whole)
