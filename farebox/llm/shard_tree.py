"""Deal documents over the shards of a cluster by weighted draws down a tree of places.

A shard lies at the end of a path, such as region, rack and shard. A document goes down
from the root: at each place, every branch draws a number from a hash of the document's
key and the branch's path, exponentially distributed with the weight below the branch as
its rate, and the lowest draw wins. A branch is so chosen in proportion to its weight, by
the key and the tree alone.

A branch's draw only changes if its own weight does. When a weight grows, documents move
into that branch and stay where they are everywhere else; when it shrinks, only documents
of that branch leave it. A shard that opens a region of its own therefore takes documents
from all others, and none of those moves between the old shards. A shard added to an
existing rack keeps movement within what its region gains and its region's own racks.

Everything is built-in column expressions.

Defined results for odd input: documents without a key share one shard; repeated keys
share a shard and take a slot each; a null text counts as empty; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.numbering import number_rows


@dataclass(frozen=True)
class Shard:
    """Where a shard lies, outermost place first, and its share of the documents relative to others."""

    path: tuple[str, ...]
    weight: float = 1.0


def even_shards(regions: int, racks: int, each: int, added: int = 0) -> list[Shard]:
    """Equal shards in equal racks and regions, then ``added`` ones that have a region each."""
    first = [Shard((str(r), str(k), str(s))) for r in range(regions) for k in range(racks) for s in range(each)]
    return first + [Shard((str(regions + i), "0", "0")) for i in range(added)]


def draw_shard(key: Column, shards: Sequence[Shard]) -> Column:
    """The place in ``shards`` of the shard that ``key`` falls to; shards without weight get nothing."""
    weights: dict[tuple[str, ...], float] = {}
    for shard in shards:
        for depth in range(len(shard.path) + 1 if shard.weight > 0 else 0):
            weights[shard.path[:depth]] = weights.get(shard.path[:depth], 0) + shard.weight
    depth = len(shards[0].path)
    if any(len(shard.path) != depth for shard in shards) or not weights:
        raise ValueError("all shards need paths of one length, and one of them a weight")
    leaves = {shard.path: i for i, shard in enumerate(shards)}
    if len(leaves) < len(shards):
        raise ValueError("two shards have the same path")
    inner = {path: i for i, path in enumerate(p for p in weights if len(p) < depth)}
    branch = lambda path: F.struct(F.lit("/".join(path)).alias("path"), F.lit(float(weights[path])).alias("weight"),
                                   F.lit(leaves[path] if len(path) == depth else inner[path]).alias("to"))
    tree = F.array(*[F.array(*[branch(p) for p in weights if p and p[:-1] == place]) for place in inner])
    # 53 bits of the hash as a number between 0 and 1
    chance = lambda path: (F.shiftrightunsigned(F.xxhash64(key, path), 11) + 0.5) / float(1 << 53)
    at = F.lit(0)
    for _ in range(depth):
        draws = F.transform(F.get(tree, at), lambda b: F.struct((-F.ln(chance(b["path"])) / b["weight"]).alias("draw"), b["to"].alias("to")))
        at = F.array_min(draws)["to"]
    return at


def shard_rows(docs: DataFrame, shards: Sequence[Shard], key: str = "doc_id") -> DataFrame:
    """``docs`` with their ``shard``, and their ``slot`` there, numbered from 0 by key, in place of columns of these names."""
    return number_rows(docs.drop("slot").withColumn("shard", draw_shard(F.col(key), shards)), "slot", [F.col(key)], ["shard"])


def write_shards(docs: DataFrame, path: str, shards: Sequence[Shard], key: str = "doc_id") -> None:
    """Write whole documents into a new folder with one sub-folder for each shard, their slots included."""
    shard_rows(docs, shards, key).write.partitionBy("shard").parquet(path)


def run_shard_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the whole ``documents`` table over 24 shards in three regions, and tell where a 25th would move them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        draw_shard(F.col("doc_id"), even_shards(3, 2, 4, added=1)).alias("grown_shard"))
    return shard_rows(docs, even_shards(3, 2, 4)).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
