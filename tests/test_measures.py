"""Graph measures, sketches, models and feed checks against brute-force versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farebox.operators import graph, models, sketches
from farebox.plans import feed_quality, tables


@pytest.fixture(scope="module")
def green(spark, sf):
    return tables.green_trips(spark, sf)


def _power_iteration(nodes, edges, d=0.85, iters=2000):
    n = len(nodes)
    pos = {v: i for i, v in enumerate(nodes)}
    r = np.full(n, 1.0 / n)
    out = {}
    for s, t, w in edges:
        out[s] = out.get(s, 0) + w
    for _ in range(iters):
        new = np.full(n, (1 - d) / n)
        lost = sum(r[pos[v]] for v in nodes if v not in out)
        new += d * lost / n
        for s, t, w in edges:
            new[pos[t]] += d * r[pos[s]] * w / out[s]
        r = new
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    # A small made-up flow graph: zone 4 has no outgoing trips, zone 5 none at all.
    trips = spark.createDataFrame([(1, 2)] * 3 + [(2, 1), (2, 3), (3, 3), (3, 4), (1, 4), (9, 1)],
                                  "PULocationID long, DOLocationID long")
    zones = spark.createDataFrame([(i, f"z{i}") for i in range(1, 6)], "LocationID long, Zone string")
    got = {r.LocationID: r["rank"] for r in graph.pagerank(trips, zones).collect()}
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 3, 1), (3, 4, 1), (1, 4, 1)]
    want = _power_iteration([1, 2, 3, 4, 5], edges)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_distributed_pagerank_agrees_with_in_task_solve(spark):
    trips = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2), (4, 1)], "PULocationID long, DOLocationID long")
    zones = spark.createDataFrame([(i, "z") for i in range(1, 6)], "LocationID long, Zone string")
    ids = zones.select(F.col("LocationID").alias("id"))
    edges = graph.flow_edges(trips, ids)
    a = {r.LocationID: r["rank"] for r in graph._pagerank_in_task(ids, edges, 0.85).collect()}
    b = {r.LocationID: r["rank"] for r in graph._pagerank_iterative(ids, edges, 0.85, 1e-12, 400).collect()}
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-9)


def test_components_match_union_find(spark, green):
    got = {r.location_id: r.component_id for r in graph.connected_components(green).collect()}
    pairs = green.select("PULocationID", "DOLocationID").distinct().toPandas()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs.itertuples(index=False):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in groups.values() for v in members}
    assert got == want


def test_distinct_routes_within_five_percent(green):
    est = {r.pickup_date: r.distinct_routes for r in sketches.approx_distinct_routes(green).collect()}
    exact = (green.groupBy(F.to_date("lpep_pickup_datetime").alias("d"))
             .agg(F.count_distinct("PULocationID", "DOLocationID").alias("n")).collect())
    for r in exact:
        assert abs(est[r.d] - r.n) <= 0.05 * r.n


def test_quantiles_and_heavy_hitters_within_bounds(spark, sf):
    yellow = tables.yellow_trips(spark, sf)
    pdf = yellow.select("source_file", "total_amount", "PULocationID").toPandas()
    q = {r.source_file: r for r in sketches.approx_fare_quantiles(yellow).collect()}
    for name, grp in pdf.dropna(subset=["total_amount"]).groupby("source_file"):
        vals = np.sort(grp.total_amount.to_numpy())
        n = len(vals)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[name][col]
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    n = len(pdf)
    top = {r.PULocationID: r.approx_trips for r in sketches.approx_top_pickup_zones(yellow).collect()}
    counts = pdf.PULocationID.value_counts()
    for zone, c in counts.items():
        if c >= 0.01 * n:
            assert abs(top[zone] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert zone not in top


def test_models_beat_constant_baselines(green):
    tip = models.tip_amount_model(green).first()
    assert tip.test_rows > 0 and tip.rmse <= 0.8 * tip.baseline_rmse
    dur = models.trip_duration_model(green).first()
    assert dur.test_rows > 0 and dur.mae <= 0.8 * dur.baseline_mae
    flagged = models.fare_anomaly_model(green)
    assert flagged.count() > 0 and flagged.where("is_anomaly").count() < 0.2 * flagged.count()
    # Made-up stray ids share one weight, however large or negative they are.
    stray = green.limit(300).withColumn("PULocationID", F.expr("if(PULocationID % 2 = 0, 9000000000000, -7)"))
    assert models.fare_anomaly_model(stray).where("PULocationID in (9000000000000, -7) and expected_fare is not null").count() > 0


def test_duplicate_lines_match_brute_force(spark, sf):
    lines = tables.yellow_lines(spark, sf)
    got = {r.source_file: tuple(r)[1:] for r in feed_quality.duplicate_trip_rows(lines).collect()}
    pdf = lines.toPandas()
    data = [c for c in pdf.columns if c != "source_file"]
    pdf["text"] = pdf[data].astype(str).agg("\u0001".join, axis=1)
    files_per_text = pdf.groupby("text").source_file.nunique()
    for name, grp in pdf.groupby("source_file"):
        other = int(grp.text.map(files_per_text).gt(1).sum())
        assert got[name] == (len(grp), grp.text.nunique(), other)


def test_row_ordinal_counts_each_file_from_zero(spark, sf):
    numbered = feed_quality.row_ordinal(tables.yellow_lines(spark, sf))
    check = numbered.groupBy("source_file").agg(F.min("index").alias("lo"), F.max("index").alias("hi"),
                                               F.count("*").alias("n"), F.count_distinct("index").alias("d"))
    for r in check.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n
    first = numbered.where("index = 0").select("source_file", "tpep_pickup_datetime").collect()
    raw = pd.read_parquet(f"{sf}/yellow_trips_raw.parquet")
    heads = raw.groupby("source_file", sort=False).head(1)
    assert {(r.source_file, r.tpep_pickup_datetime) for r in first} == set(
        zip(heads.source_file, heads.tpep_pickup_datetime))


def test_validation_quarantines_untypeable_lines(spark, sf, tmp_path):
    lines = tables.yellow_lines(spark, sf)
    counts = feed_quality.quarantine_load(lines, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert counts["stored"] + counts["quarantined"] == counts["read"]
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert set(r.source_file for r in bad.collect()) <= {"yellow_tripdata_2021-06.csv.gz"}


def test_zone_flow_rank_matches_power_iteration_on_the_tables(spark, sf):
    got = {r.LocationID: r["rank"] for r in graph.run_zone_flow_rank(spark, sf).collect()}
    trips = pd.read_parquet(f"{sf}/green_trips.parquet", columns=["PULocationID", "DOLocationID"])
    nodes = sorted(pd.read_parquet(f"{sf}/taxi_zones.parquet").LocationID.unique())
    known = set(nodes)
    flows = trips[trips.PULocationID.isin(known) & trips.DOLocationID.isin(known)]
    edges = [(s, t, w) for (s, t), w in flows.groupby(["PULocationID", "DOLocationID"]).size().items()]
    want = _power_iteration(nodes, edges, iters=300)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_components_on_a_long_chain_and_separate_pieces(spark):
    # A made-up path of 40 zones (ids shuffled) plus a separate pair.
    import random
    ids = list(range(1000, 1040))
    random.Random(5).shuffle(ids)
    rows = [(ids[i], ids[i + 1]) for i in range(len(ids) - 1)] + [(7, 9)]
    trips = spark.createDataFrame(rows, "PULocationID long, DOLocationID long")
    got = {r.location_id: r.component_id for r in graph.connected_components(trips).collect()}
    assert got == {**{i: 1000 for i in ids}, 7: 7, 9: 7}
