"""Find benchmark items, whole or lightly edited, inside training documents.

A match is an item-sized window of a document whose shingles (runs of five words,
lower-cased) are similar enough to the item's. Shingles weigh more the fewer items
have them, and similarity is the weight of the common shingles over that of all.

1. A window can only be similar if it shares a shingle with some item, so windows
   are laid where a document's shingle lines up with the same one of an item.
2. Each distinct window gets a SimHash fingerprint of its weighted shingles. The
   fingerprint is cut into four blocks. Two fingerprints within the search radius differ
   in at most a fourth of it in at least one block, so looking up every value that near in
   an index of the items by block finds all of them, and few others.
3. The weighted similarity of each item found is computed on the full sets.

The benchmark is held in parts of a fixed number of items, one pass over the
documents each, so memory does not depend on its size; shingles are weighed by all
items together. Documents never move.

Defined results for odd input: null or empty texts and items match nothing; an item
shorter than a shingle is one shingle; repeated items and rows are reported each;
empty tables give an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from farebox.llm.words import TextBlock, mix, text_blocks, window_hashes
from farebox.session import materialize

SHINGLE_WORDS = 5
#: Fingerprints of windows at similarity 0.8 differ in about 10 of 64 bits; three deviations more are allowed.
RADIUS = 19
#: Blocks of a fingerprint, and all differences of a block's bits that have to be looked up.
BLOCKS, BLOCK_BITS = 4, 16
_NEAR = np.flatnonzero(np.bitwise_count(np.arange(1 << BLOCK_BITS)) <= RADIUS // BLOCKS)
#: Benchmark items searched in one pass over the documents.
ITEMS_AT_ONCE = 20_000


def _set_bits(values: np.ndarray) -> np.ndarray:
    """Values as rows of 64 bits."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


class ItemIndex:
    """Shingles, weights and fingerprints of some benchmark items."""

    def __init__(self, items: list[tuple[object, str | None]], min_similarity: float, counts: DataFrame | None = None, n_items: int = 0) -> None:
        """``counts`` tells how many of all ``n_items`` have each shingle; without it, these are all."""
        self.min_similarity = min_similarity
        self.ids, self.sets, self.lengths, self.widths = [], [], [], []
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for block in text_blocks(pc.utf8_lower(pa.array([t for _, t in items], pa.string()))):
            for i in range(len(block)):
                words = block.word_hashes[block.word_bounds[i]:block.word_bounds[i + 1]]
                if len(words):
                    width = min(len(words), SHINGLE_WORDS)
                    shingles = window_hashes(words, width)
                    for offset, shingle in enumerate(shingles.tolist()):
                        self.places[width][shingle].append((offset, len(words)))
                    self.ids.append(items[block.first + i][0])
                    self.sets.append(np.unique(shingles))
                    self.lengths.append(len(words))
                    self.widths.append(width)
        self.places = {width: {s: sorted(set(at)) for s, at in own.items()} for width, own in self.places.items()}
        self.shingles = {width: np.array(sorted(own), np.uint64) for width, own in self.places.items()}
        every, df = np.unique(np.concatenate(self.sets), return_counts=True) if self.sets else (np.zeros(0, np.uint64), np.zeros(0))
        self.n_items = n_items if counts is not None else len(self.sets)
        if counts is not None and len(every):
            own = counts.sparkSession.createDataFrame(pa.table({"shingle": every.view(np.int64)}))
            found = counts.join(own, "shingle").toArrow().sort_by("shingle")
            order = np.argsort(found.column("shingle").to_numpy().view(np.uint64))
            every, df = found.column("shingle").to_numpy().view(np.uint64)[order], found.column("n").to_numpy()[order]
        self.weighed, self.weight = every, np.log1p(self.n_items / np.maximum(df, 1))
        self.prints = np.array([self.fingerprint(s) for s in self.sets], np.uint64)
        values = self._blocks(self.prints)
        self.by_block = [np.argsort(v, kind="stable") for v in values]
        self.starts = [np.searchsorted(v[order], np.arange((1 << BLOCK_BITS) + 1)) for v, order in zip(values, self.by_block)]

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        """A shingle of no item weighs as much as one of a single item."""
        at = np.minimum(np.searchsorted(self.weighed, shingles), len(self.weighed) - 1)
        return np.where(self.weighed[at] == shingles, self.weight[at], np.log1p(self.n_items))

    def fingerprint(self, shingles: np.ndarray) -> int:
        """The sign of each bit's weighted sum over the shingles."""
        signs = _set_bits(mix(shingles.copy())) * 2.0 - 1
        return int(np.packbits(self.weights(shingles) @ signs > 0, bitorder="little").view("<u8")[0])

    @staticmethod
    def _blocks(prints: np.ndarray) -> list[np.ndarray]:
        return [(prints >> np.uint64(i * BLOCK_BITS) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64) for i in range(BLOCKS)]

    def candidates(self, own: int) -> np.ndarray:
        """The items of which at least one block is near that of a fingerprint."""
        found = []
        for value, order, starts in zip(self._blocks(np.array([own], np.uint64)), self.by_block, self.starts):
            near = value ^ _NEAR
            filled = near[starts[near + 1] > starts[near]]
            found += [order[starts[v]:starts[v + 1]] for v in filled.tolist()]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def similar_items(self, shingles: np.ndarray, width: int) -> list[tuple[int, float]]:
        """Items within the radius whose weighted similarity is high enough."""
        own = self.fingerprint(shingles)
        found = self.candidates(own)
        found = found[np.bitwise_count(self.prints[found] ^ np.uint64(own)) <= RADIUS]
        out = []
        for item in found.tolist():
            if self.widths[item] == width:
                both = self.weights(np.intersect1d(shingles, self.sets[item])).sum()
                either = self.weights(np.union1d(shingles, self.sets[item])).sum()
                if both >= self.min_similarity * either:
                    out.append((item, float(both / either)))
        return out

    def matches(self, block: TextBlock) -> dict[tuple[int, int], tuple[float, int, int]]:
        """By text and item: the best similarity, the window's first word and its length."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        known: dict[bytes, list[tuple[int, float]]] = {}
        for width, wanted in self.shingles.items():
            all_shingles = window_hashes(block.word_hashes, width)
            marks = np.zeros(1 << 20, bool)  # sorts out nearly all shingles before the exact look-up
            marks[(wanted & np.uint64(0xFFFFF)).astype(np.int64)] = True
            hits = np.flatnonzero(marks[(all_shingles & np.uint64(0xFFFFF)).astype(np.int64)])
            hits = hits[np.isin(all_shingles[hits], wanted)]
            text = np.searchsorted(block.word_bounds, hits, "right") - 1
            windows = {(max(h - offset, int(block.word_bounds[t])), n, t) for h, t in zip(hits.tolist(), text.tolist())
                       for offset, n in self.places[width][int(all_shingles[h])]}
            for start, n, t in windows:
                end = min(start + n, int(block.word_bounds[t + 1]))
                if end - start < width:
                    continue
                own = np.unique(all_shingles[start:end - width + 1])
                if (found := known.get(key := own.tobytes())) is None:
                    found = known[key] = self.similar_items(own, width)
                for item, similarity in found:
                    first = start - int(block.word_bounds[t])
                    best[t, item] = max(best.get((t, item), (0.0, 0, 0)), (similarity, -first, end - start))
        return best


def _shingle_counts(texts: DataFrame) -> DataFrame:
    """In how many items each ``shingle`` occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = ItemIndex(list(enumerate(batch.column(0).to_pylist())), 1.0).sets
            shingles, n = np.unique(np.concatenate(own), return_counts=True) if own else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            yield pa.record_batch({"shingle": pa.array(shingles.view(np.int64)), "n": pa.array(n)})

    return texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _indexes(items: DataFrame, min_similarity: float, key: str, text: str) -> Iterator[tuple[ItemIndex, bool]]:
    """The benchmark as indexes of at most ``ITEMS_AT_ONCE`` items, and whether there are several."""
    items = items.select(F.col(key), F.col(text).cast("string").alias("text"))
    n_items, counts = items.where(F.col("text").rlike(r"[^ \t-\r]")).count(), None
    if several := items.count() > ITEMS_AT_ONCE:
        counts = materialize(_shingle_counts(items.select("text")), "shingle-counts")
    held: list[tuple[object, str | None]] = []
    for row in items.toLocalIterator():
        held.append((row[0], row[1]))
        if len(held) == ITEMS_AT_ONCE:
            yield ItemIndex(held, min_similarity, counts, n_items), several
            held = []
    if held or not several:
        yield ItemIndex(held, min_similarity, counts, n_items), several


def find_contamination(docs: DataFrame, items: DataFrame, min_similarity: float = 0.8, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and item that match, with the best window's place and similarity."""
    rows = docs.select(F.col(key), F.col(text).cast("string"))
    item_type = items.select(item_key).schema[0].dataType
    schema = f"`{key}` {rows.schema[0].dataType.simpleString()}, `{item_key}` {item_type.simpleString()}, first_word long, n_words long, similarity double"

    def search(index: ItemIndex) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(pc.utf8_lower(batch.column(1))):
                    found = index.matches(block)
                    yield pa.record_batch([batch.column(0).take(pa.array([block.first + t for t, _ in found], pa.int64())),
                                           pa.array([index.ids[i] for _, i in found], out_type), pa.array([-f for _, f, _ in found.values()], pa.int64()),
                                           pa.array([n for _, _, n in found.values()], pa.int64()), pa.array([s for s, _, _ in found.values()], pa.float64())],
                                          [key, item_key, "first_word", "n_words", "similarity"])
        return rows.mapInArrow(find, schema)

    out_type = to_arrow_type(item_type)
    # several indexes are used and let go one by one
    return reduce(DataFrame.union, (materialize(search(index), "matches") if several else search(index)
                                    for index, several in _indexes(items, min_similarity, item_key, item_text)))


def drop_contaminated(docs: DataFrame, items: DataFrame, min_similarity: float = 0.8, text: str = "text",
                      item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    at = docs.columns.index(text)

    def clean(docs: DataFrame, index: ItemIndex) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(pc.utf8_lower(batch.column(at))):
                    good = np.ones(len(block), bool)
                    good[[t for t, _ in index.matches(block)]] = False
                    yield batch[block.first:block.first + len(block)].filter(pa.array(good))
        return docs.mapInArrow(keep, docs.schema)

    for index, several in _indexes(items, min_similarity, item_key, item_text):
        docs = materialize(clean(docs, index), "clean") if several else clean(docs, index)
    return docs


def run_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the whole ``documents`` table."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
