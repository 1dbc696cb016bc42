"""Group documents whose word shingles are nearly the same.

Each document stands for the set of its distinct shingles (runs of consecutive
words, lower-cased). Documents with equal sets are one node from the start, however
many there are. Candidates for links come from min-hashes with tensored banding:

* A few small collections of min-hashes are computed, each hashed to one value.
* Every pair of collections forms the key of one table. ``n`` collections so serve
  ``n * (n - 1) / 2`` tables, and the work of hashing shingles grows only with the
  square root of the number of tables.

Two sets meet in a table when at least two collections agree. With the defaults, a
pair of similarity 0.8 misses all 66 tables once in about 10,000 times. Within a
table key, sets are paired with each other as long as there are few; in a crowded key,
each is only paired with its neighbour and the first one. Every pair is confirmed on the
full sets, first each set's likeliest partner, then those pairs of small keys that are still
in different components.

Crowded keys that still hold several components are then looked at with the full sets at
hand: those of the smallest components are compared with all others where they lie, after
small bit maps of their shingles have ruled out most. Only links that join two components
leave the task, so there are fewer than sets, however many pairs were compared. This is
repeated until no two components meet uncompared: no meeting is left out, and a large group
of copies, which is one component after the first look, never meets itself.

Defined results for odd input: a document without words is linked with nothing; a
document without an id stands alone, without a component; rows that share an id are
judged by their own texts; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.words import TextBlock, mix, text_blocks, window_hashes, windows_inside
from farebox.session import materialize


MARK_BITS = 2048


@dataclass(frozen=True)
class Similarity:
    """What counts as nearly the same, and how candidates are searched."""

    shingle_words: int = 5
    percent: int = 80
    collections: int = 12
    hashes_each: int = 2
    #: Sets of one table key that are all paired with each other; a key with more is crowded.
    paired: int = 12
    #: Sets of a crowded key that are compared with all others in each further look.
    leaders: int = 1024


def _shingles(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and their bounds by text; a shorter text is one shingle."""
    hashes, bounds = block.word_hashes, block.word_bounds
    at, text = windows_inside(bounds, width)
    out = window_hashes(hashes, width)[at]
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    whole = np.array([window_hashes(hashes[bounds[i]:bounds[i] + sizes[i]], int(sizes[i]))[0] + np.uint64(sizes[i]) for i in short], np.uint64)
    text = np.concatenate([text, short])
    order = np.argsort(text, kind="stable")
    return np.concatenate([out, whole])[order], np.searchsorted(text[order], np.arange(len(block) + 1))


def _sets(block: TextBlock, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in order."""
    hashes, bounds = _shingles(block, width)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _marks(shingles: np.ndarray) -> bytes:
    """A bit map in which each shingle sets one bit. A bit of one set only stands for at least one shingle that the other lacks."""
    bits = np.zeros(MARK_BITS, np.uint8)
    bits[(mix(shingles.copy()) % np.uint64(MARK_BITS)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def _set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def sketch_documents(docs: DataFrame, how: Similarity, key: str, text: str) -> DataFrame:
    """``key``, ``set_id``, ``n_shingles`` and the hashed collections of every document."""
    n_hashes = how.collections * how.hashes_each
    factors = mix(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), lower=True):
                sets = _sets(block, how.shingle_words)
                sizes = np.array([len(s) for s in sets], np.int64)
                filled = np.flatnonzero(sizes)
                found = np.zeros((len(block), how.collections), np.uint64)
                if len(filled):
                    flat, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
                    for i, factor in enumerate(factors):
                        lowest = np.minimum.reduceat(flat * factor, starts)
                        found[filled, i // how.hashes_each] = mix(found[filled, i // how.hashes_each] + lowest)
                collections = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * how.collections), pa.array(found.view(np.int64).ravel()))
                yield pa.record_batch({"key": batch.column(0)[block.first:block.first + len(block)],
                                       "set_id": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                                       "n_shingles": pa.array(sizes), "collections": collections})

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(sketch, f"key {rows.schema[0].dataType.simpleString()}, set_id long, n_shingles long, collections array<long>")


def table_rows(sets: DataFrame, how: Similarity) -> DataFrame:
    """Each set's key in every table."""
    left, right = np.triu_indices(how.collections, 1)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2).flatten().to_numpy().view(np.uint64).reshape(-1, how.collections)
            table = mix(mix(found[:, left] + np.arange(len(left), dtype=np.uint64)) + found[:, right])
            yield pa.record_batch({"table": pa.array(table.view(np.int64).ravel()),
                                   "set_id": pa.array(np.repeat(batch.column(0).to_numpy(), len(left))),
                                   "size": pa.array(np.repeat(batch.column(1).to_numpy(), len(left)).astype(np.int32))})

    return sets.select("set_id", "n_shingles", "collections").mapInArrow(keys, "table long, set_id long, size int")


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Each row's place among the rows of the same key, which follow each other."""
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return np.arange(len(keys)) - np.repeat(start, np.diff(np.append(start, len(keys))))


def meetings(rows: DataFrame, paired: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that meet in a table, the number of ``tables`` they are paired in, and whether one is ``small``.

    ``rows`` are sorted by table key within their partitions. All sets of a crowded key are
    also rows of their own: ``a``, their ``table`` key and their ``size``.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = [np.zeros(0, np.int64)] * 3  # of the open table key: its first sets, and its last one
        before = 0  # sets of the open key seen so far
        for batch in batches:
            own = [batch.column(i).to_numpy().astype(np.int64) for i in range(3)]
            if not len(own[0]):
                continue
            rank = _ranks(own[0])
            if before and kept[0][0] == own[0][0]:
                rank[own[0] == own[0][0]] += before
                earlier = np.append(np.arange(len(kept[0]) - 1), before - 1)
            else:
                kept, earlier = [x[:0] for x in own], np.zeros(0, np.int64)
            new, rank = len(earlier), np.concatenate([earlier, rank])
            table, set_id, size = (np.concatenate(x) for x in zip(kept, own))
            index = np.arange(len(table))
            first = np.maximum.accumulate(np.where(rank == 0, index, 0))
            crowded = index[new:][rank[new:] >= paired]
            found = [(crowded, crowded - 1), (crowded, first[crowded])]
            for back in range(1, paired):
                near = index[new:][(rank[new:] >= back) & (rank[new:] < paired)]
                found.append((near, near - back))
            one, other = (set_id[np.concatenate(side)] for side in zip(*found))
            yield pa.record_batch({"a": pa.array(np.minimum(one, other)), "b": pa.array(np.maximum(one, other)), "table": pa.nulls(len(one), pa.int64()),
                                   "size": pa.nulls(len(one), pa.int32()), "small": pa.array(np.arange(len(one)) >= 2 * len(crowded))})
            full = crowded[rank[crowded] == paired]
            held = np.concatenate([crowded, (first[full][:, None] + np.arange(paired)).ravel()])
            yield pa.record_batch({"a": pa.array(set_id[held]), "b": pa.nulls(len(held), pa.int64()), "table": pa.array(table[held]),
                                   "size": pa.array(size[held].astype(np.int32)), "small": pa.nulls(len(held), pa.bool_())})
            last = index[table == table[-1]]
            before = int(rank[-1]) + 1
            last = last if len(last) <= paired else np.append(last[:paired], last[-1])
            kept = [x[last] for x in (table, set_id, size)]

    return (rows.mapInArrow(pairs, "a long, b long, table long, size int, small boolean")
            .groupBy("a", "b", "table").agg(F.count("*").alias("tables"), F.first("size").alias("size"), F.max("small").alias("small")))


class _Crowd:
    """Sets of one or more table keys with their components, which merge as links are found."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.merged: dict[int, int] = {}
        self.links: list[tuple[int, int]] = []

    def current(self, labels: np.ndarray) -> np.ndarray:
        """The labels that components have now."""
        known, where = np.unique(labels, return_inverse=True)
        for i, label in enumerate(known.tolist()):
            while label in self.merged:
                label = self.merged[label]
            known[i] = label
        return known[where]

    def compare(self, rows: dict[str, np.ndarray], later: np.ndarray, earlier: np.ndarray) -> None:
        """Link pairs of rows that belong to different components."""
        labels, n, marks = rows["label"], rows["n"], rows["marks"]
        apart = labels[later] != labels[earlier]
        later, earlier = later[apart], earlier[apart]
        # a bit of one set only stands for at least one shingle that the other lacks
        x, y = marks[later], marks[earlier]
        both = np.minimum(n[later] - np.bitwise_count(x & ~y).sum(1, dtype=np.int64), n[earlier] - np.bitwise_count(y & ~x).sum(1, dtype=np.int64))
        fits = (100 + self.percent) * both >= self.percent * (n[later] + n[earlier])
        for i, j in zip(later[fits].tolist(), earlier[fits].tolist()):
            if labels[i] != labels[j] and _similar(rows["shingles"][i], rows["shingles"][j], self.percent):
                self.links.append((int(rows["set_id"][i]), int(rows["set_id"][j])))
                self.merged[int(labels[i])] = int(labels[j])
                labels[labels == labels[i]] = labels[j]


def joining_links(rows: DataFrame, percent: int, leaders: int) -> DataFrame:
    """Links ``a``, ``b`` that join components whose sets meet in a crowded table key.

    ``rows`` are sorted by table key within their partitions and carry full sets. The first
    ``leaders`` sets of a key are compared with all others; the rest come back as rows of
    their own, ``a`` with their ``table`` key and ``size``, to be looked at again.
    """
    fields = ("table", "set_id", "n", "label", "marks", "shingles")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crowd, kept, before = _Crowd(percent), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            own = {f: batch.column(i).to_numpy().astype(np.int64) for i, f in enumerate(fields[:4])}
            own["marks"] = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            own["shingles"] = np.array([*batch.column(5).to_pylist(), None], object)[:-1]
            rank = _ranks(own["table"])
            if kept is not None and kept["table"][0] == own["table"][0]:
                rank[own["table"] == own["table"][0]] += before
                rank, new = np.concatenate([np.arange(len(kept["table"])), rank]), len(kept["table"])
                own = {f: np.concatenate([kept[f], own[f]]) for f in fields}
            else:
                new = 0
            own["label"] = crowd.current(own["label"])
            index = np.arange(len(rank))
            first = np.maximum.accumulate(np.where(rank == 0, index, 0))
            for leader in range(min(leaders, int(rank.max()))):
                others = index[new:][rank[new:] > leader]
                crowd.compare(own, others, first[others] + leader)
            left = index[new:][rank[new:] >= leaders]
            yield pa.record_batch({"a": pa.array([a for a, _ in crowd.links] + own["set_id"][left].tolist(), pa.int64()),
                                   "b": pa.array([b for _, b in crowd.links] + [None] * len(left), pa.int64()),
                                   "table": pa.array([None] * len(crowd.links) + own["table"][left].tolist(), pa.int64()),
                                   "size": pa.array([None] * len(crowd.links) + own["n"][left].tolist(), pa.int32())})
            crowd.links = []
            last = index[own["table"] == own["table"][-1]]
            before = int(rank[-1]) + 1
            kept = {f: own[f][last[:leaders]] for f in fields}

    return rows.mapInArrow(look, "a long, b long, table long, size int")


def _similar(one: bytes, other: bytes, percent: int) -> bool:
    """Whether two full sets, as sorted hashes, share enough."""
    x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [_similar(one.as_buffer(), other.as_buffer(), percent) for one, other in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.select("a", "b").join(shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("other")), "b")
            .select("a", "b", "one", "other").mapInArrow(compare, "a long, b long"))


def _still_apart(crowded: DataFrame, labels: DataFrame) -> DataFrame:
    """The sets of crowded table keys that hold several components, with the number of ``members`` that theirs has there."""
    rows = (crowded.select("table", F.col("a").alias("set_id"), "size").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("label", F.coalesce("label", "set_id")))
    members = rows.groupBy("table", "label").agg(F.count("*").alias("members"))
    several = members.groupBy("table").agg(F.count("*").alias("components")).where("components > 1")
    return rows.join(members.join(several, "table", "left_semi"), ["table", "label"])


def group_near_duplicates(docs: DataFrame, how: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (the smallest key reachable over links) and ``kept`` for each document."""
    sketches = materialize(sketch_documents(docs, how, key, text), "sketches")
    sets = sketches.where("set_id is not null and key is not null").groupBy("set_id").agg(
        F.min("key").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("collections").alias("collections"))
    tables = table_rows(sets, how).repartition("table").sortWithinPartitions("table", "set_id")
    met = materialize(meetings(tables, how.paired), "pairs")
    pairs, crowded = met.where("b is not null").select("a", "b", "tables", "small"), met.where("b is null").select("a", "table", "size")
    involved = met.select(F.explode(F.array("a", "b")).alias("set_id")).where("set_id is not null").distinct().join(sets.select("set_id", "least"), "set_id")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), lower=True):
                found = _sets(block, how.shingle_words)
                wanted = batch.column(0).to_numpy()[block.first:block.first + len(block)]
                same = [i for i, s in enumerate(found) if len(s) and _set_id(s) == wanted[i]]  # another row may share the key
                yield pa.record_batch({"set_id": pa.array(wanted[same]), "shingles": pa.array([found[i].tobytes() for i in same], pa.binary()),
                                       "marks": pa.array([_marks(found[i]) for i in same], pa.binary())})

    texts = docs.select(F.col(key).alias("least"), F.col(text).cast("string").alias("text")).join(involved, "least")
    shingles = materialize(texts.select("set_id", "text").mapInArrow(full_sets, "set_id long, shingles binary, marks binary"), "shingles")

    likeliest = (pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "tables")
                 .groupBy("p.a").agg(F.max(F.struct("tables", F.negative("p.b").alias("other"))).alias("best"))
                 .select(F.least("a", F.negative("best.other")).alias("a"), F.greatest("a", F.negative("best.other")).alias("b")).distinct())
    links = materialize(_confirmed(likeliest, shingles, how.percent), "links")
    labels = connected_components(links)
    label_of = [labels.select(F.col("node").alias(c), F.col("label").alias(f"label_{c}")) for c in "ab"]
    apart = (pairs.where("small").join(label_of[0], "a", "left").join(label_of[1], "b", "left")
             .where(~(F.coalesce("label_a", "a") == F.coalesce("label_b", "b"))).join(likeliest, ["a", "b"], "left_anti"))
    more = materialize(_confirmed(apart, shingles, how.percent), "links")
    while True:
        if not more.isEmpty():
            links = links.union(more)
            labels = connected_components(links)
        mixed = materialize(_still_apart(crowded, labels), "crowded")
        if mixed.isEmpty():
            break
        rows = (mixed.join(shingles, "set_id").repartition("table").sortWithinPartitions("table", "members", "label", "set_id")
                .select("table", "set_id", "size", "label", "marks", "shingles"))
        met = materialize(joining_links(rows, how.percent, how.leaders), "pairs")
        more, crowded = met.where("b is not null").select("a", "b").distinct(), met.where("b is null").select("a", "table", "size")
    grouped = sets.select("set_id", "least").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    smallest = grouped.where("label is not null").groupBy("label").agg(F.min("least").alias("smallest"))
    component = grouped.join(smallest, "label", "left").select("set_id", F.coalesce("smallest", "least").alias("component_id"))
    out = sketches.select("key", "set_id", "n_shingles").join(component, "set_id", "left")
    return out.select(F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id"),
                      F.coalesce(F.col("key") == F.coalesce("component_id", "key"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, how: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that nearly repeat one with a smaller key, with all their columns."""
    dropped = group_near_duplicates(docs, how, key, text).where("not kept").select(F.col(key)).distinct()
    return docs.join(dropped, key, "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the whole ``documents`` table over links of similarity 0.8 on four-word shingles."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), Similarity(shingle_words=4))
