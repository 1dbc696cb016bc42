"""Score the quality of documents from preferences between labelled ones.

A document labelled good is preferred to one labelled bad. The Bradley-Terry model
gives each document a worth, and the chance that one is preferred to another is the
logistic function of the difference of their worths. With worths linear in the
documents' features, learning is logistic regression on feature differences of
preference pairs. The share of bad documents among all labelled ones then says at
which quantile of their worths good documents begin; there the score is 0.7.

Features are measured once over all documents. Only those of a bounded number of
labelled documents reach the driver, where the few weights are fitted; the quantile
is taken over every labelled document that may be learned from.

Defined results for odd input: null and empty texts are scored like any other, from
features that are all zero; documents without an id are scored but never learned from;
labels that are null count as missing; without labels of both kinds all scores are
0.7; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.quality_rules import measure
from farebox.llm.words import TextBlock, text_blocks
from farebox.session import materialize

#: Labelled documents that the weights are fitted on at most, those with the lowest hashes of their ids.
MAX_LABELLED = 20_000
#: Preference pairs drawn from them.
MAX_PAIRS = 200_000
GOOD_FROM = 0.7


def features(block: TextBlock) -> np.ndarray:
    """One row of numbers, mostly between 0 and 1, for each text."""
    found = measure(block, 8)
    words = np.maximum(found["n_words"], 1)
    starts, ends = block.spans
    length, hashes, text = ends - starts, block.word_hashes, block.text_of_word
    per_text = lambda flags: np.bincount(text[flags], minlength=len(block)) / words
    follows = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))[:len(text)]
    chars = np.maximum(found["classes"].sum(axis=1, keepdims=True), 1)
    lines = np.bincount(np.searchsorted(block.bounds, np.flatnonzero(block.data == 10), "right") - 1, minlength=len(block)) + 1
    long_words = np.bincount(text, np.minimum(length, 40), minlength=len(block)) / words / 10
    columns = [found["n_repeat_words"] / words, found["n_dup_lines"] / lines, 1 - found["common"][:, 0] / words, per_text(follows), per_text(length == 1),
               per_text(length > 20), long_words, np.log1p(found["n_words"]) / 10, 1 / words]
    out = np.column_stack([found["classes"] / chars, *columns])
    return np.hstack([out, np.sqrt(out)])  # roots tell small shares apart


def fit_preferences(rows: np.ndarray, good: np.ndarray, penalty: float = 1e-3, seed: int = 7) -> np.ndarray:
    """Weights of the features; their weighted sum is a document's worth."""
    if good.all() or not good.any():
        return np.zeros(rows.shape[1])
    scale = rows.std(axis=0) + 1e-6
    scaled, rng = rows / scale, np.random.default_rng(seed)
    better, worse = (rng.choice(np.flatnonzero(kind), MAX_PAIRS) for kind in (good, ~good))
    gap, weights = scaled[better] - scaled[worse], np.zeros(rows.shape[1])
    for _ in range(25):  # Newton's method on the mean logistic loss
        chance = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ (chance - 1) / len(gap) + penalty * weights
        curve = (gap * (chance * (1 - chance))[:, None]).T @ gap / len(gap) + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def good_from(worths: DataFrame) -> float:
    """The worth between the ranks up to which labelled documents are bad and from which they are good.

    ``worths`` has ``worth`` and ``good`` for each labelled document. The ranks are found with a
    mergeable sketch, within one document in 100,000.
    """
    n, bad = worths.agg(F.count("*"), F.count_if(~F.col("good"))).first()
    if bad in (0, n):
        return 0.0
    ranks = F.array(*[F.lit((bad + side) / n) for side in (-0.5, 0.5)])
    below, above = worths.agg(F.percentile_approx("worth", ranks, 100_000)).first()[0]
    return below + (above - below) * (1 - bad / n)


def score_documents(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``key``, ``score`` and ``predicted`` for each document; labels count only where ``learn`` (over ``key``) is true."""
    rows = docs.select(F.col(key), F.col(text).cast("string"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = features(block).astype(np.float32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
                yield pa.record_batch([batch.column(0)[block.first:block.first + len(block)], lists], [key, "features"])

    kind = rows.schema[0].dataType.simpleString()
    found = materialize(rows.mapInArrow(measured, f"`{key}` {kind}, features array<float>"), "features")
    marks = labels.where(F.col(label).isNotNull()).select(F.col(key), F.col(label).cast("int").alias("_label"))
    labelled = materialize(found.join(marks.where(learn), key), "labelled")
    known = labelled.orderBy(F.xxhash64(key), "_label").limit(MAX_LABELLED).select("features", "_label").toArrow()
    width = features(next(text_blocks(pa.array([""])))).shape[1]
    learned = known.column("features").combine_chunks().flatten().to_numpy().reshape(-1, width).astype(float)
    weights = fit_preferences(learned, known.column("_label").to_numpy() == 1)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(batch.column(0).flatten().to_numpy().reshape(-1, width) @ weights), batch.column(1)], ["worth", "good"])

    start = good_from(labelled.select("features", (F.col("_label") == 1).alias("good")).mapInArrow(weighed, "worth double, good boolean"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).flatten().to_numpy().reshape(-1, width)
            score = 1 / (1 + np.exp(-np.clip(own @ weights - start, -30, 30)) * (1 - GOOD_FROM) / GOOD_FROM)
            yield pa.record_batch([batch.column(0), pa.array(score), pa.array((score >= GOOD_FROM).astype(np.int32))], [key, "score", "predicted"])

    return found.mapInArrow(scored, f"`{key}` {kind}, score double, predicted int")


def run_document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table; a quarter of the ids, chosen by their CRC-32, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scores = score_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
