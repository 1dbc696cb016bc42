"""Graph measures over the zone-to-zone trip flow: weighted PageRank and connected zones.

Trips are first reduced to weighted edges with a grouped count (map-side
combined, so hot zones cost nothing extra). The node set is the zone lookup,
whose size does not grow with the trips, so the edge list is bounded by
zones x zones whatever the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import tables
from farebox.session import checkpoint_root, materialize

DAMPING = 0.85
# Largest node count solved exactly inside one task (dense N x N system);
# larger graphs use the distributed power iteration.
IN_TASK_NODE_LIMIT = 3_000


def flow_edges(trips: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w): trips between two lookup zones, self-loops kept."""
    ids = node_ids.select(F.col("id")).distinct()
    counts = trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))
    return (counts.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select("src", "dst", "w"))


def _solve_pagerank(pdf: pd.DataFrame, damping: float) -> pd.DataFrame:
    nodes = np.sort(pdf.loc[pdf["kind"] == "node", "src"].unique())
    n = len(nodes)
    pos = {v: i for i, v in enumerate(nodes)}
    e = pdf[pdf["kind"] == "edge"]
    m = np.zeros((n, n))
    if len(e):
        np.add.at(m, (e["dst"].map(pos).to_numpy(), e["src"].map(pos).to_numpy()), e["w"].to_numpy(float))
    out_w = m.sum(axis=0)
    dangling = out_w == 0
    m[:, ~dangling] /= out_w[~dangling]
    m[:, dangling] = 1.0 / n
    rank = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    rank /= rank.sum()
    return pd.DataFrame({"LocationID": nodes.astype("int64"), "rank": rank})


def _pagerank_in_task(node_ids: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    rows = (node_ids.select(F.lit("node").alias("kind"), F.col("id").alias("src"),
                            F.lit(None).cast("bigint").alias("dst"), F.lit(None).cast("bigint").alias("w"))
            .unionByName(edges.select(F.lit("edge").alias("kind"), "src", "dst", "w")))
    return rows.groupBy(F.lit(0).alias("g")).applyInPandas(
        lambda pdf: _solve_pagerank(pdf, damping), "LocationID bigint, rank double")


def _pagerank_iterative(node_ids: DataFrame, edges: DataFrame, damping: float,
                        tol: float, max_iter: int, checkpoint_every: int = 5) -> DataFrame:
    checkpoint_root(node_ids.sparkSession)
    nodes = materialize(node_ids.select(F.col("id")).distinct(), "rank-nodes")
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = materialize(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")),
                        "rank-edges")
    dangling = nodes.join(out.withColumnRenamed("src", "id"), "id", "left_anti")
    ranks = nodes.select("id", F.lit(1.0 / n).alias("r"))
    for i in range(max_iter):
        contrib = (trans.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("p")).alias("c")))
        lost = dangling.join(ranks, "id").agg(F.sum("r")).first()[0] or 0.0
        new = (nodes.join(contrib, "id", "left")
               .select("id", (F.lit((1 - damping) / n)
                              + damping * (F.coalesce("c", F.lit(0.0)) + F.lit(lost / n))).alias("r")))
        if (i + 1) % checkpoint_every == 0:
            new = materialize(new, "rank-values")
            delta = new.join(ranks.withColumnRenamed("r", "old"), "id").agg(
                F.max(F.abs(F.col("r") - F.col("old")))).first()[0]
            ranks = new
            if delta is None or delta < tol:
                return ranks.select(F.col("id").alias("LocationID"), F.col("r").alias("rank"))
        else:
            ranks = new
    raise RuntimeError(f"ranks did not settle within {max_iter} rounds")


def pagerank(trips: DataFrame, zone_lookup: DataFrame, damping: float = DAMPING,
             tol: float = 1e-13, max_iter: int = 400) -> DataFrame:
    """Weighted PageRank of lookup zones over trip flows; ranks sum to 1.

    Zones with no outgoing trips spread their rank evenly over all zones.
    """
    node_ids = zone_lookup.select(F.col("LocationID").alias("id")).distinct()
    edges = flow_edges(trips, node_ids)
    if node_ids.count() <= IN_TASK_NODE_LIMIT:
        return _pagerank_in_task(node_ids, edges, damping)
    return _pagerank_iterative(node_ids, edges, damping, tol, max_iter)


def connected_components(trips: DataFrame) -> DataFrame:
    """Each zone id seen in trips with the smallest id reachable through trips as links.

    Min-label propagation over the distinct undirected id pairs: one join and
    one grouped minimum per round (combined map-side, so a node with many links
    is not a skewed group). Each round is written to the checkpoint folder, so
    lineage and size estimates stay short. Rounds stop when no label changes,
    after at most the graph's diameter; zone graphs are shallow.
    """
    checkpoint_root(trips.sparkSession)
    ends = trips.select(F.col("PULocationID").alias("a"), F.col("DOLocationID").alias("b"))
    # Both directions of every trip, de-duplicated with a map-side partial aggregate.
    links = materialize(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct(), "component-links")
    nodes = (trips.select(F.col("PULocationID").alias("id"))
             .unionByName(trips.select(F.col("DOLocationID").alias("id")))
             .where(F.col("id").isNotNull()).distinct())
    labels = materialize(nodes.select("id", F.col("id").alias("label")), "component-labels")
    while True:
        offered = (links.join(labels.withColumnRenamed("id", "a"), "a")
                   .select(F.col("b").alias("id"), F.col("label").alias("offer")))
        best = offered.groupBy("id").agg(F.min("offer").alias("offer"))
        new = materialize(labels.join(best, "id", "left")
                          .select("id", F.least("label", F.coalesce("offer", "label")).alias("label"),
                                  F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("moved")),
                          "component-labels")
        changed = new.where("moved").limit(1).count()
        labels = new.drop("moved")
        if changed == 0:
            break
    return labels.select(F.col("id").alias("location_id"), F.col("label").alias("component_id"))


def run_zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    return pagerank(tables.green_trips(spark, folder), tables.zones(spark, folder))


def run_zone_reachability(spark: SparkSession, folder: str) -> DataFrame:
    return connected_components(tables.green_trips(spark, folder))


# Zones connected by trips, stated as DuckDB SQL over the raw tables as views:
# every id reachable from a node over undirected links, keeping the smallest.
ZONE_REACHABILITY_SQL = (
    "WITH RECURSIVE e AS (SELECT PULocationID AS a, DOLocationID AS b FROM green_trips "
    "UNION SELECT DOLocationID, PULocationID FROM green_trips), "
    "r(node, reach) AS (SELECT a, a FROM e UNION SELECT r.node, e.b FROM r JOIN e ON r.reach = e.a) "
    "SELECT node AS location_id, MIN(reach) AS component_id FROM r GROUP BY 1"
)
