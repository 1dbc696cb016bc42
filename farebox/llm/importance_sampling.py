"""Draw the documents that look most like a target collection, with some chance for all others.

Words and pairs of words are hashed to buckets. Counting the buckets over all documents and
over the target gives each bucket a gain, the logarithm of how much more frequent it is in
the target. A document's weight is the mean gain of its features, looked up in one array.
Adding random numbers of the Gumbel distribution, which depend on the key alone, turns the
highest scores into a random draw without replacement by those weights.

The cutoff is found without sorting all scores. A quantile sketch gives two scores that
should enclose it; exact counts outside of them prove that they do, or widen them; only the
rows between them are sorted.

Defined results for odd input: a null text or one without words has no features and the
weight 0; documents without a key have no score and are not drawn; repeated rows count and
are drawn each; without a target text, all buckets are judged against an empty target; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.numbering import number_rows
from farebox.llm.words import TextBlock, text_blocks
from farebox.session import materialize

#: Words longer than this have their checksum taken one at a time.
LONG_WORD = 64

#: Digits, letters in lower case and all bytes beyond ASCII stay; every other byte becomes a space.
_WORD_BYTES = np.full(256, 0x20, np.uint8)
_WORD_BYTES[0x30:0x3A] = np.arange(0x30, 0x3A)
_WORD_BYTES[0x61:0x7B] = _WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)
_WORD_BYTES[0x80:] = np.arange(0x80, 0x100)

#: How the low byte of a CRC-32 acts on the rest when one more byte follows.
_CRC_STEP = np.array([zlib.crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], np.uint32)


@cache
def _crc_shifts() -> np.ndarray:
    """For up to ``LONG_WORD`` following zero bytes: what each value of each byte of a CRC-32 becomes."""
    state = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None])
    out = [state]
    for _ in range(LONG_WORD):
        state = _CRC_STEP[state & 0xFF] ^ state >> 8
        out.append(state)
    return np.array(out)


def _checksums(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32 of each word, and of each word with a space and the next one. (The last has no next one and takes the first.)"""
    starts, ends = block.spans
    size = ends - starts
    state = np.full(len(size), 0xFFFFFFFF, np.uint32)
    todo, done = np.flatnonzero(size <= LONG_WORD), 0
    while len(todo):
        own = state[todo]
        state[todo] = _CRC_STEP[(own ^ block.data[starts[todo] + done]) & 0xFF] ^ own >> 8
        done += 1
        todo = todo[size[todo] > done]
    words = ~state
    long = np.flatnonzero(size > LONG_WORD)
    text = lambda i: block.data[starts[i]:ends[i]].tobytes()
    words[long] = [zlib.crc32(text(i)) for i in long]
    # joined checksums: the first part's, moved on by the bytes of the second, and the second part's
    spaced = ~(_CRC_STEP[(~words ^ 0x20) & 0xFF] ^ ~words >> 8)
    after, following = np.roll(words, -1), np.roll(size, -1)
    shifts, by = _crc_shifts(), np.minimum(following, LONG_WORD)
    pairs = after.copy()
    for byte in range(4):
        pairs ^= shifts[by, byte, spaced >> 8 * byte & 0xFF]
    for i in np.flatnonzero(following > LONG_WORD):
        pairs[i] = zlib.crc32(text((i + 1) % len(size)), int(spaced[i]))
    return words, pairs


def _features(texts: pa.Array, buckets: int) -> Iterator[tuple[TextBlock, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts with the buckets of their words and of their word pairs, and the text of each pair."""
    for block in text_blocks(texts):
        block = TextBlock(_WORD_BYTES[block.data], block.bounds, block.first)
        words, pairs = _checksums(block)
        text = block.text_of_word
        inside = np.flatnonzero(text[1:] == text[:-1])
        yield block, (words % buckets).astype(np.int64), (pairs[inside] % buckets).astype(np.int64), text[inside]


def count_buckets(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of a one-column frame of texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, words, pairs, _ in _features(batch.column(0), buckets):
                total += np.bincount(words, minlength=buckets) + np.bincount(pairs, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(filled), "n": pa.array(total[filled])})

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier each bucket is in the target, with one added to each count."""
    n = len(source)
    s_all, t_all = float(source.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, seed: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, pairs, text_of_pair in _features(batch.column(1), len(gains)):
                bounds = block.word_bounds
                total = np.diff(np.concatenate([[0], np.cumsum(gains[words])])[bounds])
                total += np.diff(np.concatenate([[0], np.cumsum(gains[pairs])])[np.searchsorted(text_of_pair, np.arange(len(block) + 1))])
                n_words = np.diff(bounds)
                n = np.maximum(2 * n_words - 1, 0)
                yield pa.record_batch([batch.column(0)[block.first:block.first + len(block)], pa.array(n_words), pa.array(n),
                                       pa.array(total // np.maximum(n, 1))], [key, "n_words", "n_features", "weight"])

    rows = docs.select(F.col(key), F.col(text).cast("string"))
    weights = rows.mapInArrow(weigh, f"`{key}` {rows.schema[0].dataType.simpleString()}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance))))


def rank_highest(scored: DataFrame, candidate: Column, percent: int, key: str = "doc_id", accuracy: int = 1000) -> DataFrame:
    """``scored`` with the ``rank`` of the ``percent`` of candidates that have the highest scores, ties by ``key``; null for all others."""
    candidate = F.coalesce(candidate & F.col("score").isNotNull(), F.lit(False))
    candidates = scored.where(candidate)
    n_drawn = candidates.count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not n_drawn:
        return scored.select("*", unranked)
    middle, margin = 1 - percent / 100, 2 / accuracy
    while True:
        ends = [max(middle - margin, 0.0), min(middle + margin, 1.0)]
        low, high = candidates.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        above, reaching = candidates.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above <= n_drawn <= reaching:
            break
        margin *= 4
    order = [-F.col("score"), F.col(key)]
    position = (F.col("_place") + 1).alias("rank")
    surely = number_rows(candidates.where(F.col("score") > high), "_place", order).select(*scored.columns, position)
    bracket = number_rows(candidates.where(F.col("score").between(low, high)), "_place", order).select(*scored.columns, position + above)
    bracket = bracket.toDF(*scored.columns, "rank").withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return surely.union(bracket).union(scored.where(~(candidate & (F.col("score") >= low))).select("*", unranked))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents with ``n_words``, ``n_features``, ``weight``, ``score`` and, if drawn, their ``rank``.

    ``target`` has one column of texts. ``percent`` of the documents with at least
    ``least_words`` words are drawn.
    """
    gains = bucket_gains(count_buckets(docs.select(F.col(text).cast("string")), buckets), count_buckets(target, buckets))
    scored = materialize(weigh_documents(docs, gains, seed, key, text), "scores")
    return rank_highest(scored, F.col("n_words") >= least_words, percent, key)


def run_importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the whole ``documents`` table by its likeness to the ``benchmark`` texts."""
    drawn = resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet").select("text"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
