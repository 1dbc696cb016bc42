"""Write documents as compact token-id files and read them back.

The documents are ordered by id over the whole table, so shard after shard holds
them in ascending order. A shard is a Parquet file, which Spark commits as a whole
and any shared store can hold; each of its rows carries one encoded block:

* ``ranks``: the token ids that occur in the block, most frequent first. A token is
  stored as its place in this list, so frequent tokens are small numbers.
* control bytes: two bits for each token give the number of its data bytes less one.
* data bytes: the places, low byte first, without leading zero bytes.

Since all control bytes stand together, a reader finds the lengths of all tokens with
one table lookup for each control byte and gathers the values without a loop.

Defined results for odd input: a null or empty text is a document of the end id
alone; documents without an id come first; rows that share an id follow each other,
ordered by text; an empty table gives no files and an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tokenizing import checksums, text_encoder
from farebox.llm.words import text_blocks
from farebox.session import work_folder

_SHIFTS = np.arange(0, 8, 2)
#: Data bytes of the four tokens that a control byte describes.
_LENGTHS = ((np.arange(256)[:, None] >> _SHIFTS) & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The ranked ids of a block and its control and data bytes."""
    counts = np.bincount(ids)
    ranks = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    place = np.zeros(len(counts), np.uint32)
    place[ranks] = np.arange(len(ranks))
    values = place[ids]
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    four = np.concatenate([extra, np.zeros(-len(extra) % 4, np.uint8)]).reshape(-1, 4)
    control = (four << _SHIFTS.astype(np.uint8)).sum(axis=1).astype(np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return ranks.astype(np.uint32), control.tobytes() + data.tobytes()


def unpack_ids(ranks: np.ndarray, payload: bytes, n_ids: int) -> np.ndarray:
    """The ids that ``pack_ids`` stored."""
    n_control = -(-n_ids // 4)
    raw = np.frombuffer(payload + bytes(4), np.uint8)
    lengths = _LENGTHS[raw[:n_control]].ravel()[:n_ids]
    starts = np.cumsum(lengths) - lengths + n_control
    values = np.ndarray((len(raw) - 3,), "<u4", raw, strides=(1,))[starts] & _MASKS[lengths]
    return ranks[values]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the token files into the new folder ``path``."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, lengths = encoder.encode(block, end_id)
                ranks, payload = pack_ids(ids)
                keys = batch.column(0)[block.first:block.first + len(block)]
                yield pa.record_batch({
                    "shard": pa.array([shard], pa.int32()), "block": pa.array([number], pa.int32()), "n_ids": pa.array([len(ids)]),
                    "keys": pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), keys),
                    "lengths": pa.array([lengths]), "ranks": pa.array([ranks.astype(np.int32)]), "payload": pa.array([payload], pa.binary())})
                number += 1

    kind = rows.schema["key"].dataType.simpleString()
    (rows.repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(encode, f"shard int, block int, n_ids long, keys array<{kind}>, lengths array<long>, ranks array<int>, payload binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row for each stored document: its place in the sequence of all ids, length and checksum."""
    files = spark.read.parquet(path)
    kind = files.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = unpack_ids(own["ranks"].values.to_numpy().astype(np.uint32), own["payload"].as_py(), own["n_ids"].as_py())
                lengths = own["lengths"].values.to_numpy()
                starts = np.cumsum(lengths) - lengths
                yield pa.record_batch({
                    "key": own["keys"].values, "shard": pa.array(np.full(len(lengths), own["shard"].as_py(), np.int32)),
                    "block": pa.array(np.full(len(lengths), own["block"].as_py(), np.int32)),
                    "start": pa.array(starts), "n_tokens": pa.array(lengths), "ids_crc32": pa.array(checksums(ids, starts, lengths))})

    documents = files.mapInArrow(decode, f"key {kind}, shard int, block int, start long, n_tokens long, ids_crc32 long")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row a file
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier.orderBy("shard")), F.lit(0)).alias("shard_start"))
    blocks = files.select("shard", "block", F.coalesce(F.sum("n_ids").over(earlier.partitionBy("shard").orderBy("block")), F.lit(0)).alias("block_start"))
    return (documents.join(blocks.join(shards, "shard"), ["shard", "block"])
            .select(F.col("key").alias(key), (F.col("shard_start") + F.col("block_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store the whole ``documents`` table as token files in the shared folder and read them back."""
    path = work_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)
    return read_token_files(spark, path)
