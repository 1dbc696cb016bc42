"""Top-k reports, samples and previews against brute-force versions (ties at the cut allowed)."""

import math

import pandas as pd
import pytest

from farebox.plans import green_reports, primitives, tables, yellow_reports
from farebox.plans.loaded_checks import top_pickup_locations, trip_preview


def _check_top(got_rows, counts: pd.Series, k: int):
    """got_rows: list of (key, value). counts: brute-force value per key (NaN-free)."""
    ordered = counts.sort_values(ascending=False)
    assert len(got_rows) == min(k, len(ordered))
    cut = ordered.iloc[len(got_rows) - 1]
    for key, value in got_rows:
        assert counts[key] == value
    assert sorted((v for _, v in got_rows), reverse=True) == [v for _, v in got_rows]
    assert all(v >= cut for _, v in got_rows)
    assert sum(1 for v in ordered if v > cut) <= len(got_rows)


def test_top_routes_match_brute_force(spark, sf):
    got = [((r.PULocationID, r.DOLocationID), r.trips) for r in yellow_reports.run_top_routes(spark, sf).collect()]
    pdf = tables.yellow_trips(spark, sf).select("PULocationID", "DOLocationID").toPandas()
    counts = pdf.fillna(-1).groupby(["PULocationID", "DOLocationID"]).size()
    counts.index = [tuple(None if x == -1 else x for x in i) for i in counts.index]
    _check_top(got, counts, 10)


def test_top_pickup_locations_match_brute_force(spark, sf):
    trips = tables.yellow_trips(spark, sf).where("source_file = 'yellow_tripdata_2021-01.csv.gz'")
    got = [(r.PULocationID, r.num_trips) for r in top_pickup_locations(trips).collect()]
    counts = trips.select("PULocationID").toPandas().PULocationID.fillna(-1).value_counts()
    counts.index = [None if x == -1 else x for x in counts.index]
    _check_top(got, counts, 10)


def test_sample_size_and_rows(spark, sf):
    green = spark.read.parquet(tables.table_path(sf, "green_trips"))
    n = green.count()
    sample = green_reports.trip_sample(green, 0.01, seed=7)
    m = sample.count()
    assert abs(m - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sample.exceptAll(green).count() == 0


def test_preview_is_a_subset(spark, sf):
    green = tables.green_trips(spark, sf)
    rows = trip_preview(green, 10)
    assert rows.count() == 10 and rows.exceptAll(green).count() == 0


def test_lookup_joins_keep_only_known_ids(spark, sf):
    trips = tables.green_trips(spark, sf)
    zones = tables.zones(spark, sf)
    known = {r.LocationID for r in zones.collect()}
    pdf = trips.select("PULocationID", "DOLocationID").toPandas()
    one = primitives.join_lookup(trips, zones)
    assert one.count() == int(pdf.PULocationID.isin(known).sum())
    two = primitives.join_two_roles(trips, zones)
    assert two.count() == int((pdf.PULocationID.isin(known) & pdf.DOLocationID.isin(known)).sum())
    named = primitives.run_filter_dimension(spark, sf)
    ids = {r.LocationID for r in zones.where("Zone = 'Marlow Harbor North'").collect()}
    assert named.count() == int(pdf.PULocationID.isin(ids).sum())


@pytest.mark.parametrize("runner", [primitives.run_first_k, primitives.run_top_k])
def test_orderings_return_ten_rows(spark, sf, runner):
    assert runner(spark, sf).count() == 10
