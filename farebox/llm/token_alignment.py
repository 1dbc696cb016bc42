"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Where both have a token end, a group of
tokens on either side covers the same bytes. The ends of each side are one rising array, and
the two are compared along a diagonal: as long as tokens match one to one, equal ends lie a
fixed number of places apart. So runs of doubling length are compared at that shift at once,
and halved again where they differ. Only the irregular group behind is walked token by
token, and the shift it leaves is the one for the next run.

A link joins the two tokens that end a group together. How often each pair of ids is linked
over the whole corpus tells which id of one vocabulary stands for which of the other.

Texts are joined with a leading space, as the piece tokenizer adds one itself.

Defined results for odd input: null and empty texts, and texts that either tokenizer does not
give back byte for byte, have no tokens; repeated rows count and are reported each; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tokenizing import TextEncoder
from farebox.llm.words import TextBlock, text_blocks
from farebox.session import materialize

#: Text bytes aligned at once; each takes some 80 bytes of memory.
ALIGN_BYTES = 1 << 19
#: Distinct words whose ids each of a worker's two tokenizers remembers.
REMEMBERED = 200_000
#: Share of all links from which on a pair's count goes to every task, so at most as many pairs as its inverse.
FREQUENT = 1 / (1 << 18)


class PlainTextEncoder(TextEncoder):
    """Reads the strings of special tokens as the text they are, and knows the bytes of its tokens."""

    remembered = REMEMBERED

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True
        # byte-level vocabularies write printable Latin-1 bytes as themselves and the others as 256, 257...
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = self.tokenizer.get_vocab()
        pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            pieces[i] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
        self.table = TokenBytes(pieces)


class PieceEncoder(TextEncoder):
    """Encodes texts that start with a space with a sentencepiece model, each distinct word once.

    No piece of the model goes on with a space after another character, so a space that
    follows another character always starts a new token.
    """

    remembered = REMEMBERED

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces with a space behind other characters")
        self.table = TokenBytes([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.whole = re.compile(b"(?!)")
        self._forget()

    def _units(self, block: TextBlock) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        space = block.data == 0x20
        cut = np.zeros(len(space) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[block.bounds[:-1]] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        units = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(space))), pa.py_buffer(block.data)])
        return units, np.zeros(len(starts), bool), np.diff(np.searchsorted(starts, block.bounds))

    def _learn(self, units: list[bytes], is_run: np.ndarray) -> None:
        found = self.model.encode([u[1:].decode() for u in units], num_threads=1)  # the model adds the first space
        for unit, ids in zip(units, found):
            self.known[unit] = len(self.known)
            if unit == b" ":  # a space alone is no text to the model
                ids.append(self.model.piece_to_id("▁"))
        self.ids = np.concatenate([self.ids, *[np.array(ids, np.uint32) for ids in found]])
        self.sizes = np.concatenate([self.sizes, np.array([len(ids) for ids in found], np.int64)])


class TokenBytes:
    """The bytes that each token id stands for."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        size = self.sizes[ids]
        return self.data[np.repeat(self.starts[ids] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))]


@lru_cache(maxsize=1)
def _encoders(one: str, other: str) -> tuple[TextEncoder, TextEncoder]:
    """The worker's pair of tokenizers."""
    return PlainTextEncoder(one), PieceEncoder(other)


def matching_runs(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Stretches of equal values in two rising arrays: where each starts in ``a`` and ``b``, and its length.

    Both arrays end with the same value.
    """
    runs, i, j, n = [], 0, 0, len(a)
    while i < n:
        x, y = a[i], b[j]
        while x != y:  # an irregular group
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        first, shift, step = i, j - i, 2
        i += 1
        while i < n and a[i:i + step] == b[i + shift:i + shift + step]:
            i += step
            step *= 2
        while step > 1 and i < n:
            step //= 2
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        i = min(i, n)
        runs.append((first, j, i - first))
        j = i + shift
    return runs


@dataclass
class Alignment:
    """The tokens of some texts on both sides, and the last tokens of their groups."""

    ids: tuple[np.ndarray, np.ndarray]
    #: Each text's first token, then the number of tokens.
    bounds: tuple[np.ndarray, np.ndarray]
    #: For each group, its last token on either side.
    last: tuple[np.ndarray, np.ndarray]
    #: Each text's first group, then the number of groups.
    groups: np.ndarray


def _intact(table: TokenBytes, ids: np.ndarray, n_ids: np.ndarray, block: TextBlock) -> np.ndarray:
    """Which texts their tokens give back byte for byte."""
    text, size = np.repeat(np.arange(len(block)), n_ids), np.diff(block.bounds)
    fits = np.bincount(text, table.sizes[ids], minlength=len(block)).astype(np.int64) == size
    wrong = np.flatnonzero(table.join(ids[fits[text]]) != block.data[np.repeat(fits, size)])
    fits[np.searchsorted(np.cumsum(np.where(fits, size, 0)), wrong, "right")] = False
    return fits


def align_block(block: TextBlock, encoders: tuple[TextEncoder, TextEncoder]) -> Alignment:
    """Align all texts of a block, which start with a space or are empty."""
    ids, counts, whole = [], [], np.ones(len(block), bool)
    for encoder in encoders:
        own, n = encoder.encode(block, 0)
        inner = np.ones(len(own), bool)
        inner[np.cumsum(n) - 1] = False  # the end ids
        ids.append(own[inner])
        counts.append(n - 1)
        whole &= _intact(encoder.table, ids[-1], counts[-1], block)
    ids = [own[np.repeat(whole, n)] for own, n in zip(ids, counts)]
    bounds = [np.concatenate([[0], np.cumsum(np.where(whole, n, 0))]) for n in counts]
    ends = [np.cumsum(encoder.table.sizes[own]) for encoder, own in zip(encoders, ids)]
    runs = np.array(matching_runs(*[e.tolist() for e in ends]), np.int64).reshape(-1, 3)
    inside = np.arange(int(runs[:, 2].sum())) - np.repeat(np.cumsum(runs[:, 2]) - runs[:, 2], runs[:, 2])
    last = [np.repeat(runs[:, side], runs[:, 2]) + inside for side in (0, 1)]
    return Alignment(tuple(ids), tuple(bounds), tuple(last), np.searchsorted(last[0], bounds[0]))


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values).cast(kind))


def _map_alignments(docs: DataFrame, files: tuple[str, str], key: str, text: str, columns: str, describe: Callable[[Alignment], list[pa.Array]]) -> DataFrame:
    """``key`` and the ``columns`` that ``describe`` makes of each block of aligned texts."""
    words = F.col(text).cast("string")
    rows = docs.select(F.col(key), F.when(F.length(words) > 0, F.concat(F.lit(" "), words)).otherwise("").alias("text"))
    names = [key, *(c.split()[0] for c in columns.split(", "))]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*files)
        for batch in batches:
            for block in text_blocks(batch.column(1), block_bytes=ALIGN_BYTES):
                yield pa.record_batch([batch.column(0)[block.first:block.first + len(block)], *describe(align_block(block, encoders))], names)

    return rows.mapInArrow(align, f"`{key}` {rows.schema[0].dataType.simpleString()}, {columns}")


def align_documents(docs: DataFrame, one: str, other: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids on both sides, ``a_ids`` and ``b_ids``, and the places there of each group's last token.

    ``one`` is the file of a byte-level tokenizer, ``other`` that of a sentencepiece model.
    """
    def arrays(found: Alignment) -> list[pa.Array]:
        sides = (0, 1)
        starts = [np.repeat(found.bounds[side][:-1], np.diff(found.groups)) for side in sides]
        return [*[_lists(found.ids[side], found.bounds[side]) for side in sides], *[_lists(found.last[side] - starts[side], found.groups) for side in sides]]

    return _map_alignments(docs, (one, other), key, text, "a_ids array<int>, b_ids array<int>, a_last array<int>, b_last array<int>", arrays)


@lru_cache(maxsize=1)
def _numerals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all numbers below ``n``, each with room for one more character, and how many there are."""
    width = len(str(n - 1)) + 1
    text = np.array([str(i) for i in range(n)], f"S{width}")
    return text.view(np.uint8).reshape(n, width), np.char.str_len(text)


def write_groups(ids: tuple[np.ndarray, np.ndarray], last: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and the end of each group in it."""
    sides = [np.diff(x, prepend=-1) for x in last]  # tokens in each group
    order_of = lambda side, before: np.arange(len(ids[side])) + np.repeat(before, sides[side])
    a_done, b_done = np.cumsum(sides[0]), np.cumsum(sides[1])
    places = order_of(0, b_done - sides[1]), order_of(1, a_done)
    n = len(ids[0]) + len(ids[1])
    values, marks = np.zeros(n, np.int64), np.full(n, ord(","), np.uint8)
    for own, at in zip(ids, places):
        values[at] = own
    marks[places[0][last[0]]], marks[places[1][last[1]]] = ord("|"), ord(";")
    digits, length = _numerals(int(values.max(initial=0)) // 65536 * 65536 + 65536)
    text, size = digits[values], length[values]
    text[np.arange(n), size] = marks
    ends = np.cumsum(size + 1)
    return text[np.arange(text.shape[1]) <= size[:, None]], ends[places[1][last[1]]]


def summarize_alignment(docs: DataFrame, one: str, other: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and a checksum of each document's groups, and how its links stand among all links of the corpus.

    ``n_best`` counts the links that are the most frequent ones of their second id, and
    ``count_sum`` adds up how often each link's pair is linked in the corpus.
    """
    def digest(found: Alignment) -> list[pa.Array]:
        text, ends = write_groups(found.ids, found.last)
        text, ends = memoryview(text), np.concatenate([[0], ends])[found.groups].tolist()
        sums = [hashlib.sha256(text[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])]
        links = found.ids[0][found.last[0]].astype(np.int64) << 32 | found.ids[1][found.last[1]]
        return [*[pa.array(np.diff(x)) for x in (*found.bounds, found.groups)], pa.array(sums, pa.string()), _lists(links, found.groups, pa.int64())]

    counted = "n_a long, n_b long, n_groups long, groups_sha256 string"
    groups = materialize(_map_alignments(docs, (one, other), key, text, f"{counted}, links array<long>", digest), "links")
    counted = f"`{key}` {groups.schema[key].dataType.simpleString()}, {counted}"
    pairs = groups.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    pairs = materialize(pairs, "pairs")
    best = pairs.groupBy("b").agg(F.max("n").alias("most"))
    pairs = materialize(pairs.join(best, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = pairs.where(F.col("n") >= max(1, total * FREQUENT)).toArrow().sort_by("pair")
    pair, times, is_best = (known.column(c).to_numpy() for c in ("pair", "n", "best"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, bounds = batch.column(6).flatten().to_numpy(), np.concatenate([[0], np.cumsum(batch.column(4).to_numpy())])
            at = np.minimum(np.searchsorted(pair, links), max(len(pair) - 1, 0))
            found = pair[at] == links if len(pair) else np.zeros(len(links), bool)
            per_text = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]))
            rest = np.flatnonzero(~found)
            yield pa.record_batch([*batch.columns[:6], per_text(np.where(found, is_best[at], False) if len(pair) else found).cast(pa.int64()),
                                   per_text(np.where(found, times[at], 0) if len(pair) else found).cast(pa.int64()),
                                   _lists(links[rest], np.searchsorted(rest, bounds), pa.int64())],
                                  ["_row", *batch.schema.names[1:6], "best", "times", "rare"])

    numbered = groups.select(F.monotonically_increasing_id().alias("_row"), "*")
    added = materialize(numbered.mapInArrow(add, f"_row long, {counted}, best long, times long, rare array<long>"), "links")
    rare = (added.select("_row", F.explode("rare").alias("pair")).join(pairs, "pair")
            .groupBy("_row").agg(F.count_if("best").alias("_best"), F.sum("n").alias("_times")))
    return added.join(rare, "_row", "left").select(
        key, "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), (F.col("best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("times") + F.coalesce("_times", F.lit(0))).alias("count_sum"), "groups_sha256")


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the piece tokenizer of the folder TOKENIZER_DIR over the whole ``documents`` table."""
    files = os.environ["TOKENIZER_DIR"]
    return summarize_alignment(spark.read.parquet(f"{folder}/documents.parquet"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
