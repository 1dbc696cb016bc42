"""Remove word passages that appeared earlier in the corpus.

Every run of ``width`` consecutive words is a window. A word goes if it lies in a
window whose words also start earlier: in a document with a smaller id, or earlier
in the same one. All windows are judged on the input as it came.

Equal windows have to meet. Sending each window on its own would send every word
``width`` times, so windows travel in super-k-mers: the minimiser of a window is the
lowest hash of its three-word groups, neighbouring windows mostly share it, and such
a run of windows goes as one packed string to the minimiser's bucket. There the
windows are cut out again and sorted, and each one after the first is reported.

Before anything is sent, repeats within a task's block of texts are settled: all but
the earliest are reported at once and stay behind. A passage in a third of all
documents so reaches its bucket once for each block, not once for each document.
The number of buckets follows the amount of text, so a bucket fits in memory.

A common line shorter than a window gives one minimiser to different windows of many
documents, and no number of buckets parts those. So windows are first counted by
minimiser. Those of frequent minimisers are dealt out by a hash of the whole window
instead, where equal ones still meet; there the hash alone is sent.

Defined results for odd input: a null text has no words; a document without an id is
neither changed nor compared; spans found in rows that share an id are removed from
all of them; a text shorter than a window is unchanged unless it repeats nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import TextBlock, text_blocks, window_hashes, windows_inside

#: Words of the groups that minimisers are chosen from.
GROUP_WORDS = 3
#: Characters of text for each bucket.
BUCKET_CHARS = 64 << 20
#: Minimisers with more windows than this are dealt out by whole windows.
FREQUENT_WINDOWS = 1 << 18
#: Characters of text for each counter of windows; minimisers share the counters by their hashes.
COUNTER_CHARS = 1 << 16


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def _later_ones(window: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Indexes of the windows that also start earlier."""
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    shared = order[np.append(same, False) | np.append(False, same)]
    shared = shared[np.lexsort((start[shared], doc[shared], window[shared]))]
    if not len(shared):
        return shared
    group = np.append(True, window[shared][1:] != window[shared][:-1])
    first = shared[np.maximum.accumulate(np.where(group, np.arange(len(shared)), 0))]
    return shared[(doc[shared] != doc[first]) | (start[shared] != start[first])]


def _spans(doc: np.ndarray, start: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """The words covered by the given windows, with neighbouring windows joined."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)) if len(doc) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
    return {"doc": doc[first], "start": start[first], "end": start[last] + width}


def _first_windows(block: TextBlock, docs: np.ndarray, width: int) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """A block's windows with their minimisers, each distinct one once, and the spans that repeat something earlier in the block."""
    at, text = windows_inside(block.word_bounds, width)
    window = window_hashes(block.word_hashes, width)[at]
    start = at - block.word_bounds[text]
    later = _later_ones(window, docs[text], start)
    repeated = _spans(docs[text[later]], start[later], width)
    first = np.ones(len(at), bool)
    first[later] = False
    least = _sliding_minimum(window_hashes(block.word_hashes, GROUP_WORDS), width - GROUP_WORDS + 1)[at] if len(at) else window
    return {"at": at[first], "doc": docs[text[first]], "text": text[first], "start": start[first], "window": window[first], "least": least[first]}, repeated


def _runs(block: TextBlock, windows: dict[str, np.ndarray], width: int) -> dict[str, np.ndarray]:
    """The super-k-mers of a block's windows."""
    at, text, least = windows["at"], windows["text"], windows["least"]
    new = np.append(True, (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1]) | (least[1:] != least[:-1])) if len(at) else np.zeros(0, bool)
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(at)))
    word_starts, word_ends = block.spans
    return {"doc": windows["doc"][head], "start": windows["start"][head], "windows": count, "least": least[head],
            "from": word_starts[at[head]], "to": word_ends[at[head] + count + width - 2] if len(head) else head}


def _frequent_minimisers(rows: DataFrame, width: int, n_counters: int) -> np.ndarray:
    """The counters, sorted, whose minimisers have more than ``FREQUENT_WINDOWS`` windows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_counters, np.int64)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                windows, _ = _first_windows(block, ids[block.first:block.first + len(block)], width)
                np.add.at(total, (windows["least"] % np.uint64(n_counters)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.record_batch({"counter": pa.array(used), "n": pa.array(total[used])})

    counted = rows.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    return np.sort(counted.where(F.col("n") > FREQUENT_WINDOWS).select("counter").toArrow().column(0).to_numpy())


_ROW = "bucket int, docs array<long>, starts array<int>, windows array<int>, words binary, size int, doc array<long>, start array<int>, end array<int>"


def _packed_windows(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """Rows of ``_ROW``: windows by bucket, and in the last columns the spans already settled.

    ``words`` holds the words of super-k-mers, or the hashes of single windows where ``windows`` is null.
    """
    rows = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long"), F.col(text).cast("string"))
    chars = rows.agg(F.sum(F.length(rows[1]))).first()[0] or 0
    n_buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-chars // BUCKET_CHARS))
    n_counters = max(1 << 10, -(-chars // COUNTER_CHARS))
    frequent = _frequent_minimisers(rows, width, n_counters)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                windows, repeated = _first_windows(block, ids[block.first:block.first + len(block)], width)
                alone = np.isin((windows["least"] % np.uint64(n_counters)).astype(np.int64), frequent)
                runs = _runs(block, {c: x[~alone] for c, x in windows.items()}, width)
                raw = block.data.tobytes()
                parts = [raw[a:b] for a, b in zip(runs["from"].tolist(), runs["to"].tolist())]
                yield by_bucket(runs["least"], runs, lambda order: b"\n".join([parts[i] for i in order.tolist()]), repeated)
                if alone.any():
                    single = {c: windows[c][alone] for c in ("doc", "start", "window")}
                    yield by_bucket(single["window"], single, lambda order: single["window"][order].tobytes(), {c: x[:0] for c, x in repeated.items()})

    def by_bucket(dealt_by: np.ndarray, found: dict[str, np.ndarray], pack_words: Callable[[np.ndarray], bytes], repeated: dict[str, np.ndarray]) -> pa.RecordBatch:
        codec = pa.Codec("zstd", 3)
        bucket = (dealt_by % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        own, first = np.unique(bucket[order], return_index=True)
        cuts = np.append(first, len(order)).astype(np.int32)
        packed = [pack_words(order[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        if not len(own):  # all repeated, or no window at all
            own, cuts, packed = np.zeros(1, np.int64), np.zeros(2, np.int32), [b""]
        listed = lambda values, kind: pa.ListArray.from_arrays(pa.array(cuts), pa.array(values[order].astype(kind)))
        ends = np.append(0, np.full(len(own), len(repeated["doc"]))).astype(np.int32)  # in the first row
        spans = [pa.ListArray.from_arrays(pa.array(ends), pa.array(repeated[c].astype(kind)))
                 for c, kind in (("doc", np.int64), ("start", np.int32), ("end", np.int32))]
        counts = listed(found["windows"], np.int32) if "windows" in found else pa.nulls(len(own), pa.list_(pa.int32()))
        return pa.record_batch([pa.array(own.astype(np.int32)), listed(found["doc"], np.int64), listed(found["start"], np.int32), counts,
                                pa.array([codec.compress(p, asbytes=True) for p in packed], pa.binary()), pa.array([len(p) for p in packed], pa.int32()), *spans],
                               ["bucket", "docs", "starts", "windows", "words", "size", "doc", "start", "end"])

    return rows.mapInArrow(pack, _ROW)


def repeated_spans(docs: DataFrame, width: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of words (``doc``, ``start``, ``end``) that repeat an earlier passage."""
    def unpack(row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(pa.Codec("zstd").decompress(row["words"].as_buffer(), row["size"].as_py()), np.uint8)
        if not row["windows"].is_valid:
            return data.view(np.uint64), row["docs"].values.to_numpy(), row["starts"].values.to_numpy().astype(np.int64)
        count = row["windows"].values.to_numpy().astype(np.int64)
        window = window_hashes(TextBlock(data, np.array([0, len(data)]), 0).word_hashes, width)
        within = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        first = np.cumsum(count + width - 1) - (count + width - 1)
        return (window[np.repeat(first, count) + within], np.repeat(row["docs"].values.to_numpy(), count),
                np.repeat(row["starts"].values.to_numpy(), count) + within)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle() -> pa.RecordBatch:
            window, doc, start = (np.concatenate(x) for x in zip(*held))
            later = _later_ones(window, doc, start)
            return as_batch(_spans(doc[later], start[later], width))

        as_batch = lambda spans: pa.record_batch({c: pa.array(spans[c].astype(np.int64)) for c in ("doc", "start", "end")})
        held, bucket = [], None
        for batch in batches:
            yield as_batch({c: batch.column(c).flatten().to_numpy() for c in ("doc", "start", "end")})
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in ("bucket", "docs", "starts", "windows", "words", "size")}
                if row["bucket"].as_py() != bucket and held:
                    yield settle()
                    held = []
                bucket = row["bucket"].as_py()
                if row["size"].as_py():
                    held.append(unpack(row))
        if held:
            yield settle()

    return _packed_windows(docs, width, key, text).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "doc long, start long, end long")


def _with_spans(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """``docs`` with a last column: starts and ends of the words to remove, or null. Its name is longer than any other, so none is equal."""
    name = max(docs.columns, key=len) + "_spans"
    by_doc = repeated_spans(docs, width, key, text).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias(name))
    return docs.join(by_doc, docs[key].cast("long") == by_doc["doc"], "left").drop(by_doc["doc"])


def _kept_words(n_words: int, spans: list[dict[str, int]] | None) -> np.ndarray:
    change = np.zeros(n_words + 1, np.int64)
    for span in spans or ():
        change[min(span["start"], n_words)] += 1
        change[min(span["end"], n_words)] -= 1
    return np.cumsum(change[:-1]) == 0


def remove_repeated_passages(docs: DataFrame, width: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated passages, with all their columns; documents left without a word go.

    White space between kept words stays as it was.
    """
    docs = docs.withColumn(text, F.col(text).cast("string"))
    names, at = docs.columns, docs.columns.index(text)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(at).to_pylist(), batch.column(len(names)).to_pylist()
            for i, own in enumerate(spans):
                if own:
                    block = next(text_blocks(pa.array([texts[i]])))
                    starts, _ = block.spans
                    keep = _kept_words(len(starts), own)
                    upto = np.append(starts[1:], len(block.data))
                    raw = block.data.tobytes()
                    texts[i] = b"".join(raw[a:b] for a, b, k in zip(starts.tolist(), upto.tolist(), keep) if k).rstrip().decode() if keep.any() else None
            left = [t is not None or not s for t, s in zip(texts, spans)]
            columns = [pa.array(texts, pa.string()) if i == at else batch.column(i) for i in range(len(names))]
            yield pa.record_batch(columns, names).filter(pa.array(left, pa.bool_()))

    return _with_spans(docs, width, key, text).mapInArrow(remove, docs.schema)


def summarize_removals(docs: DataFrame, width: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its words, how many are removed, and the SHA-256 of the rest joined by single spaces."""
    rows = _with_spans(docs.select(F.col(key), F.col(text).cast("string")), width, key, text)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, digests = [], [], []
            for value, own in zip(batch.column(1), batch.column(2)):
                words = value.as_buffer().to_pybytes().split() if value.is_valid else []
                n_words.append(len(words))
                if own.is_valid:
                    keep = _kept_words(len(words), own.as_py())
                    words = [w for w, k in zip(words, keep) if k]
                n_removed.append(n_words[-1] - len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())],
                                  [key, "n_words", "n_removed", "kept_sha256"])

    return rows.mapInArrow(digest, f"`{key}` {rows.schema[0].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 20 words that repeat anywhere in the whole ``documents`` table."""
    return summarize_removals(spark.read.parquet(f"{folder}/documents.parquet"))
