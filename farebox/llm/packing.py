"""Pack tokenized documents into as few training sequences of a fixed length as possible.

Texts are tokenized where they lie and cut into pieces. Only the number of pieces
of each length decides how they are packed, and there are at most as many lengths
as a sequence has tokens. So the plan is made from that small histogram, in a time
that does not depend on the number of documents: take the longest piece left and
look for one, two or three available lengths that fill its gap exactly; if there
are none, put the longest piece that fits into the gap and look again. A pattern
found is used as often as its lengths are available.

The pieces of one length are interchangeable. Each is numbered within its length by
counters of the task that made it plus the counts of earlier tasks, and takes the
place that the plan holds for that number. No piece passes through the driver, and
no task holds all pieces of a frequent length.

Defined results for odd input: a null or empty text is a piece of the end id alone;
repeated rows are packed once each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tokenizing import checksums, text_encoder
from farebox.llm.words import text_blocks
from farebox.session import materialize


def _exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths with the sum ``gap``; empty if there are none."""
    if left[gap]:
        return (gap,)

    def pair(total: int, counts: np.ndarray) -> tuple[int, ...]:
        small = np.arange(1, total // 2 + 1)
        fits = (counts[small] > 0) & (counts[total - small] > (small == total - small))
        return (total - int(small[fits.argmax()]), int(small[fits.argmax()])) if fits.any() else ()

    if two := pair(gap, left):
        return two
    for long in np.flatnonzero(left[:gap - 1])[::-1]:
        left[long] -= 1
        rest = pair(gap - int(long), left)
        left[long] += 1
        if rest:
            return (int(long), *rest)
    return ()


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that share a sequence, and how often each is used.

    ``counts[n]`` is the number of pieces of length ``n``; its last index is the
    length of a sequence. Every piece is used exactly once.
    """
    left, size, plan = counts.astype(np.int64), len(counts) - 1, []
    for longest in range(size, 0, -1):
        while left[longest]:
            pattern, gap = [longest], size - longest
            rest = left.copy()
            rest[longest] -= 1
            while gap:
                found = _exact_fill(rest, gap)
                if not found:
                    fitting = np.flatnonzero(rest[:gap + 1])
                    if not len(fitting):
                        break
                    found = (int(fitting[-1]),)
                pattern += found
                gap -= sum(found)
                np.subtract.at(rest, list(found), 1)
            uses = Counter(pattern)
            times = min(int(left[n]) // k for n, k in uses.items())
            for n, k in uses.items():
                left[n] -= k * times
            plan.append((tuple(pattern), times))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For runs of piece numbers within a length: the first sequence and the offset in it."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for n in pattern:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"length": table[:, 0], "first": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """The pieces of every document, numbered within their task and length, ``with_ids`` or without."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, lengths = encoder.encode(block, end_id)
                n_pieces = -(-lengths // size)
                doc = np.repeat(np.arange(len(block)), n_pieces)
                piece = np.arange(len(doc)) - (np.cumsum(n_pieces) - n_pieces)[doc]
                end = lengths[doc] - (n_pieces[doc] - 1 - piece) * size  # the first piece takes the remainder
                start = np.maximum(end - size, 0)
                length = end - start
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                number = np.empty(len(doc), np.int64)
                number[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=size + 1)
                own_ids = {"ids": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), pa.array(ids.astype(np.int32)))} if with_ids else {}
                yield pa.record_batch({
                    "key": batch.column(0)[block.first:block.first + len(block)].take(pa.array(doc)), "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start), "length": pa.array(length),
                    "ids_crc32": pa.array(checksums(ids, (np.cumsum(lengths) - lengths)[doc] + start, length)),
                    "task": pa.array(np.full(len(doc), task, np.int32)), "number": pa.array(number)} | own_ids)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long, task int, number long" + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """One row for each piece with its sequence and its offset there, and ``with_ids`` its token ids."""
    ids = ["ids"] * with_ids
    pieces = materialize(cut_pieces(docs, tokenizer, end_id, size, key, text, with_ids), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = _places(plan_sequences(counts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = np.rec.fromarrays([places["length"], places["first"]])
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(runs, np.rec.fromarrays([length, number], dtype=runs.dtype), "right") - 1 if len(length) else length
            columns = [batch.column(c) for c in ("key", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array(places["sequence"][at] + number - places["first"][at]), pa.array(places["offset"][at]), *map(batch.column, ids)]
            yield pa.record_batch(columns, [key, "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *ids])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", F.col("number") + F.col("before"))
    kind = pieces.schema["key"].dataType.simpleString()
    return numbered.select("key", "piece", "start", "length", "ids_crc32", "number", *ids).mapInArrow(
        place, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long" + ", ids array<int>" * with_ids)


def pack(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Sequences of at most 1024 tokens of the byte-level tokenizer in the folder TOKENIZER_DIR."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=2, with_ids=with_ids)


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
