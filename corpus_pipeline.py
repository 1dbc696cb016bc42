"""Prepare a document corpus for training: filter, de-duplicate, decontaminate and pack.

Each stage takes a session, the documents that its predecessor kept, and the folder of
tables; the last returns the packed sequences. Between stages the documents are written
as Parquet in the shared folder, so a lost executor never repeats an earlier stage.

Defined results for odd input: documents without words go; those without an id are judged
like others; rows that share an id are judged by their own texts, and go together if one of
them is a copy; other columns stay as they are until the last stage; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.contamination import drop_contaminated
from farebox.llm.near_dedup import drop_near_duplicates
from farebox.llm.packing import pack
from farebox.llm.quality_rules import keep_good_documents
from farebox.llm.repeated_passages import remove_repeated_passages
from farebox.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 20 words that appeared earlier."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids packed into training sequences."""
    return pack(docs, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
