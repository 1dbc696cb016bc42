"""Lines delivered twice, flows between boroughs and the zone name table; all rows are made up for the tests."""

import datetime as dt

from farebox.jobs.zone_names import table_round_trip
from farebox.plans.feed_quality import redelivered_lines
from farebox.plans.yellow_reports import borough_flow_by_month
from farebox.schemas import YELLOW_COLUMNS


def test_lines_of_a_later_file(spark):
    name = lambda month: f"yellow_tripdata_{month}.csv.gz"
    line = lambda month, vendor, fee=None: (name(month), vendor, *["x"] * (len(YELLOW_COLUMNS) - 2), fee)
    rows = [line("2021-11", "1"), line("2022-02", "1"), line("2022-02", "1"), line("2021-12", "1"), line("2021-11", "1.0"),
            line("2021-11", None, ""), line("2022-01", None, ""), line("2022-01", "", None), line("2021-12", "7"), line("2021-12", "7")]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("source_file", *YELLOW_COLUMNS)))
    found = redelivered_lines(lines)
    assert found.columns == [*YELLOW_COLUMNS, "first_file", "later_file", "months_apart"]
    assert sorted((r[0] or "", r[-4], r.first_file, r.later_file, r.months_apart) for r in found.collect()) == [
        ("", "", name("2021-11"), name("2022-01"), 2), ("1", None, name("2021-11"), name("2021-12"), 1), ("1", None, name("2021-11"), name("2022-02"), 3)]


def test_flows_add_both_fleets(spark):
    day = dt.datetime(2021, 1, 31, 23, 59)
    trips = lambda pickup, rows: spark.createDataFrame(rows, f"{pickup} timestamp_ntz, PULocationID long, DOLocationID long, total_amount double")
    yellow = trips("tpep_pickup_datetime", [(day, 1, 2, 5.0), (day, 1, 2, 5.0), (day, 2, 1, None), (None, 1, 2, 9.0), (day, 1, 99, 9.0), (day, None, 1, 9.0)])
    green = trips("lpep_pickup_datetime", [(day, 3, 2, -1.0), (day, 1, 4, 2.0), (dt.datetime(2088, 1, 1), 1, 2, 1.0)])
    zones = spark.createDataFrame([(1, "Queens"), (2, "Bronx"), (3, "Queens"), (4, None)], "LocationID long, Borough string")
    assert {tuple(r) for r in borough_flow_by_month(yellow, green, zones).collect()} == {
        ("2021-01", "Queens", "Bronx", 3, 9.0), ("2021-01", "Bronx", "Queens", 1, None), ("2021-01", "Queens", None, 1, 2.0), ("2088-01", "Queens", "Bronx", 1, 1.0)}


def test_only_fitting_names_are_stored(spark):
    zones = spark.createDataFrame([(1, "N/A"), (2, None), (3, " Ärger "), (4, "é" * 50), (5, "x" * 51), (2**31, "far"), (6, "y" * 50 + "  "), (7, "")],
                                  "LocationID long, Zone string")
    want = {(1, "N/A"), (2, None), (3, " Ärger "), (4, "é" * 50), (6, "y" * 50), (7, "")}
    for _ in range(2):
        stored = table_round_trip(zones)
        assert stored.dtypes == [("id", "int"), ("name", "string")]
        assert {(r.id, r.name.rstrip() if r.id == 6 else r.name) for r in stored.collect()} == want


def test_rough_comparison_of_keys_never_decides(spark, monkeypatch):
    """With one number for all keys every line passes the first comparison, and the result stays the same."""
    fields = lambda i: [str(i)] * len(YELLOW_COLUMNS)
    rows = [(f"yellow_tripdata_2021-{m:02d}.csv.gz", *fields(i)) for m, lines in ((1, (1, 2, 3)), (2, (3, 4)), (3, (3, 5))) for i in lines]
    lines = spark.createDataFrame(rows, "source_file string, " + ", ".join(f"{c} string" for c in YELLOW_COLUMNS))
    monkeypatch.setattr("farebox.plans.feed_quality.KEY_SLOTS", 1)
    assert sorted((r.VendorID, r.later_file[16:23], r.months_apart) for r in redelivered_lines(lines).collect()) == [("3", "2021-02", 1), ("3", "2021-03", 2)]
