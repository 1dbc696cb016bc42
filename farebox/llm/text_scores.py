"""Score texts by a language model learned from the corpus, and by its word counts.

The mixing model's counters have a fixed size, so each task fills its own and they are
added up, part by part, over all training documents. The finished table is small enough
to go to every task by its parameters alone.

Word counts grow with the corpus. Words with at least a millionth of all tokens are at
most a million and go to every task as well; they make up most of any text. Only the
other words travel, each to its own count, so no frequent word gathers in one place.

Defined results for odd input: a null or empty text is the end mark alone; a document
without an id is learned from; repeated rows count and are scored each; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.mixing_model import N_COUNTERS, count_symbols, log10_probabilities, log_odds
from farebox.llm.words import text_blocks
from farebox.session import materialize

#: Text bytes modelled at once; each takes some 70 bytes of memory.
MODEL_BYTES = 2 << 20
#: Counters that are added up together; whole slots.
PART = 1 << 16
#: Share of all tokens from which on a word's count goes to every task.
FREQUENT = 1 / (1 << 20)
#: Stands for the end mark among the hashes of words.
END = np.uint64(0x656E64)


def learn_table(texts: DataFrame) -> np.ndarray:
    """The mixing model's table, learned from all texts of a one-column frame."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, codec = np.zeros(N_COUNTERS, np.uint32), pa.Codec("zstd", 1)
        for batch in batches:
            for block in text_blocks(batch.column(0), True, MODEL_BYTES):
                count_symbols(block, counts)
        for part in range(-(-N_COUNTERS // PART)):
            own = counts[part * PART:(part + 1) * PART]
            if own.any():
                yield pa.record_batch({"part": pa.array([part], pa.int32()), "size": pa.array([own.nbytes]), "data": pa.array([codec.compress(own.tobytes(), asbytes=True)])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, codec = None, None, pa.Codec("zstd")
        done = lambda: pa.record_batch({"part": pa.array([part], pa.int32()), "odds": pa.array([log_odds(total).tobytes()])})
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if part is not None:
                        yield done()
                    part, total = row["part"], np.zeros(row["size"] // 4, np.int64)
                total += np.frombuffer(codec.decompress(row["data"], row["size"]), np.uint32)
        if part is not None:
            yield done()

    table = np.zeros(N_COUNTERS, np.int8)
    for row in (texts.mapInArrow(count, "part int, size long, data binary").repartition("part").sortWithinPartitions("part")
                .mapInArrow(add, "part int, odds binary").toLocalIterator()):
        odds = np.frombuffer(row["odds"], np.int8)
        table[row["part"] * PART:row["part"] * PART + len(odds)] = odds
    return table


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs, by the hash of its lower-cased form, with the end of each text counted as a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0), lower=True):
                words, counts = np.unique(block.word_hashes, return_counts=True)
                yield pa.record_batch({"word": pa.array(np.append(words, END).view(np.int64)), "n": pa.array(np.append(counts, len(block)))})

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows where ``learn`` is true.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in training, and
    ``train_tokens`` all in training. ``base_score`` is the text's probability from word
    counts with one added to each, ``score`` that from the mixing model.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string"))
    training = docs.where(learn).select(F.col(text).cast("string"))
    table = learn_table(training)
    counts = materialize(count_words(training), "word-counts")
    n_train, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") >= max(1, n_train * FREQUENT)).toArrow()
    order = np.argsort(frequent.column("word").to_numpy().view(np.uint64))
    words, seen = frequent.column("word").to_numpy().view(np.uint64)[order], frequent.column("n").to_numpy()[order]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2), True, MODEL_BYTES):
                hashes = np.append(block.word_hashes, END)
                at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
                n = np.where(words[at] == hashes, seen[at], 0) if len(words) else np.zeros(len(hashes), np.int64)
                known, logs, rest = n[:-1] > 0, np.log10(n + 1.0), np.flatnonzero(n[:-1] == 0)
                per_text = lambda x: np.bincount(block.text_of_word, x, minlength=len(block))
                own = slice(block.first, block.first + len(block))
                others = pa.ListArray.from_arrays(pa.array(np.searchsorted(rest, block.word_bounds).astype(np.int32)), pa.array(hashes[rest].view(np.int64)))
                yield pa.record_batch([batch.column(0)[own], batch.column(1)[own], pa.array(np.diff(block.word_bounds) + 1),
                                       pa.array(per_text(known).astype(np.int64) + int(n[-1] > 0)), pa.array(per_text(logs[:-1]) + logs[-1]),
                                       pa.array(log10_probabilities(block, table)), others], ["_row", key, "n_tokens", "known", "logs", "score", "others"])

    kind = rows.schema[0].dataType.simpleString()
    scored = materialize(rows.select(F.monotonically_increasing_id().alias("_row"), "*").mapInArrow(
        score, f"_row long, `{key}` {kind}, n_tokens long, known long, logs double, score double, others array<long>"), "scores")
    others = (scored.select("_row", F.explode("others").alias("word")).join(counts, "word")
              .groupBy("_row").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("_logs")))
    total = F.col("logs") + F.coalesce("_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(max(1, n_train + n_distinct + 1))))
    return scored.drop("others").join(others, "_row", "left").select(
        key, "n_tokens", (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"), total.alias("base_score"), "score")


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table; a seventh of the ids, chosen by their CRC-32, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
