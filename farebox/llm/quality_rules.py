"""Reject documents that repeat themselves or whose make-up differs from their language's.

A first set of rules needs the text alone: enough words, and not too many of them
in word windows that the text repeats. The rest is judged by distributions.
Histograms are counted for each document and compared with the mean histograms of
the documents of the same language by the Jensen-Shannon distance (square root of
the divergence to base 2, 0 for equal and 1 for disjoint histograms). Short texts
have noisy histograms, so those of character classes and of common words only count
from a minimum length on. Two histograms of two bins each are steady enough for every
text with enough words: symbols against other characters, and words equal to the one
before against other words. There only more symbols or repeats than usual count.

The references are gathered over all documents in a first pass; a second pass
judges each row where it lies, so no text is shuffled and no row is joined.

Defined results for odd input: a null or empty text has no words and is rejected;
a null or unknown language is compared with the mean of all documents that share
this lack; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.languages import COMMON_WORDS
from farebox.llm.words import TextBlock, text_blocks, window_hashes, windows_inside

SYMBOLS = "#*$%&|<>"
#: Lower case, upper case, digits, white space, sentence marks, other ASCII, beyond ASCII, symbols.
N_CLASSES = 8
_CLASS = np.full(256, 5, np.int8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[32, 9, 10, 11, 12, 13]] = 0, 1, 2, 3
_CLASS[[ord(c) for c in ".,;:?'\"()-"]] = 4
_CLASS[128:], _CLASS[[ord(c) for c in SYMBOLS]] = 6, 7
_CLASS[128:192] = N_CLASSES  # not the first byte of a character

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict; distances lie between 0 and 1."""

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    min_chars_compared: int = 100
    max_class_distance: float = 0.33
    min_words_compared: int = 150
    max_word_distance: float = 0.3
    max_symbol_distance: float = 0.1
    max_echo_distance: float = 0.3


def _common_word_table() -> tuple[np.ndarray, np.ndarray, int]:
    """Bin of a word by the low 16 bits of its hash, the hash to confirm it, and the number of bins."""
    words = sorted({w for own in COMMON_WORDS.values() for w in own})
    hashes = next(text_blocks(pa.array([" ".join(words)]))).word_hashes
    bins, confirm = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.uint64)
    slots = (hashes & np.uint64(0xFFFF)).astype(np.int64)
    bins[slots], confirm[slots] = np.arange(1, len(words) + 1), hashes
    return bins, confirm, len(words) + 1


_BINS, _CONFIRM, N_WORD_BINS = _common_word_table()
#: Histograms that have a reference, with their numbers of bins.
HISTOGRAMS = {"classes": N_CLASSES, "common": N_WORD_BINS, "symbols": 2, "echoes": 2}
N_BINS = sum(HISTOGRAMS.values())


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _duplicate_lines(block: TextBlock) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    ends = ends - ((ends > starts) & (block.data[ends - 1] == 10)) if len(starts) else ends
    words_before = np.searchsorted(block.spans[0], np.concatenate([starts, ends]))
    filled = words_before[len(starts):] > words_before[:len(starts)]
    starts, ends = starts[filled], ends[filled]
    if not len(starts):
        return np.zeros(len(block), np.int64)
    offsets = np.empty(2 * len(starts) + 1, np.int64)
    offsets[:-1:2], offsets[1::2], offsets[-1] = starts, ends, len(block.data)
    lines = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(block.data)])
    codes = lines.take(pa.array(np.arange(0, 2 * len(starts), 2))).dictionary_encode().indices.to_numpy()
    text = np.searchsorted(block.bounds, starts, "right") - 1
    first = np.unique(text * (int(codes.max()) + 1) + codes, return_index=True)[1]
    return np.bincount(text, minlength=len(block)) - np.bincount(text[first], minlength=len(block))


def _repeated_words(block: TextBlock, width: int) -> np.ndarray:
    """Words that lie in a window of ``width`` words found at least twice in the same text."""
    at, text = windows_inside(block.word_bounds, width)
    keys = window_hashes(block.word_hashes, width)[at] + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(block.word_hashes) + 1, np.int64)
    if len(again):
        slot = np.minimum(np.searchsorted(again, keys), len(again) - 1)
        hit = at[again[slot] == keys]
        np.add.at(change, hit, 1)
        np.add.at(change, hit + width, -1)
    return _per_text(np.cumsum(change[:-1]) > 0, block.word_bounds)


def measure(block: TextBlock, width: int) -> dict[str, np.ndarray]:
    """Counts for each text of a block: ``METRICS`` and ``HISTOGRAMS``."""
    kinds = np.repeat(np.arange(len(block)) * (N_CLASSES + 1), np.diff(block.bounds)) + _CLASS[block.data]
    classes = np.bincount(kinds, minlength=len(block) * (N_CLASSES + 1)).reshape(len(block), -1)[:, :N_CLASSES]
    hashes = block.word_hashes
    slots = (hashes & np.uint64(0xFFFF)).astype(np.int64)
    bins = np.where(_CONFIRM[slots] == hashes, _BINS[slots], 0)
    common = np.bincount(block.text_of_word * N_WORD_BINS + bins, minlength=len(block) * N_WORD_BINS)
    text, n_words, word_chars = block.text_of_word, np.diff(block.word_bounds), classes.sum(axis=1) - classes[:, 3]
    echoes = np.bincount(text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])], minlength=len(block))
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": classes[:, 7],
        "n_dup_lines": _duplicate_lines(block),
        "n_repeat_words": _repeated_words(block, width),
        "classes": classes,
        "common": common.reshape(len(block), N_WORD_BINS),
        "symbols": np.column_stack([classes[:, 7], word_chars - classes[:, 7]]),
        "echoes": np.column_stack([echoes, n_words - echoes]),
    }


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts from its row of reference shares; 0 for an empty row."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(total, 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip((left + right) / 2, 0, 1)), 0)


def _languages(column: pa.Array) -> np.ndarray:
    known = {code: i for i, code in enumerate(COMMON_WORDS, 1)}
    return np.array([known.get(x, 0) for x in column.to_pylist()], np.int64)


def base_failed(found: dict[str, np.ndarray], rules: Rules) -> np.ndarray:
    return (found["n_words"] < rules.min_words) | (100 * found["n_repeat_words"] > rules.max_repeat_percent * found["n_words"])


def language_references(docs: DataFrame, rules: Rules = Rules(), text: str = "text", lang: str = "lang") -> np.ndarray:
    """Mean shares of each histogram bin by language, over all documents that pass the first rules.

    Row 0 is for documents of no known language. The result has one row per known
    language, whatever the size of the corpus.
    """
    n_lang = len(COMMON_WORDS) + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_lang, 1 + N_BINS))
        for batch in batches:
            langs = _languages(batch.column(1))
            for block in text_blocks(batch.column(0)):
                found = measure(block, rules.window)
                good = ~base_failed(found, rules)
                shares = [np.ones((len(block), 1))] + [found[h] / np.maximum(found[h].sum(axis=1, keepdims=True), 1) for h in HISTOGRAMS]
                np.add.at(total, langs[block.first:block.first + len(block)][good], np.hstack(shares)[good])
        rows = np.flatnonzero(total[:, 0])
        lang_of, bin_of = np.nonzero(total[rows])
        yield pa.record_batch({"lang": pa.array(rows[lang_of]), "bin": pa.array(bin_of), "share": pa.array(total[rows][lang_of, bin_of])})

    gathered = (docs.select(F.col(text).cast("string"), F.col(lang).cast("string"))
                .mapInArrow(sums, "lang long, bin long, share double")
                .groupBy("lang", "bin").agg(F.sum("share").alias("share")).collect())
    total = np.zeros((n_lang, 1 + N_BINS))
    for row in gathered:
        total[row["lang"], row["bin"]] = row["share"]
    return total[:, 1:] / np.maximum(total[:, :1], 1)


def verdict(found: dict[str, np.ndarray], langs: np.ndarray, references: np.ndarray, rules: Rules) -> dict[str, np.ndarray]:
    """Whether each text failed the first rules, its distances in character classes and common words, and whether it is kept."""
    own = references[langs]
    usual = dict(zip(HISTOGRAMS, np.split(own, np.cumsum([*HISTOGRAMS.values()])[:-1], axis=1)))
    classes, common, symbols, echoes = (js_distance(found[h], usual[h]) for h in HISTOGRAMS)
    more = lambda h: found[h][:, 0] > usual[h][:, 0] * found[h].sum(axis=1)
    has = own.sum(axis=1) > 0  # a language without any good document has no reference
    failed = base_failed(found, rules)
    strange = has & (((found["classes"].sum(axis=1) >= rules.min_chars_compared) & (classes > rules.max_class_distance))
                     | ((found["n_words"] >= rules.min_words_compared) & (common > rules.max_word_distance))
                     | (more("symbols") & (symbols > rules.max_symbol_distance)) | (more("echoes") & (echoes > rules.max_echo_distance)))
    return {"base_failed": failed, "kept": ~failed & ~strange, "class_distance": classes, "word_distance": common}


VERDICT_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, kept boolean, class_distance double, word_distance double")


def judge_documents(docs: DataFrame, rules: Rules = Rules(), key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts, distances and verdict for each document, one row per row of ``docs``."""
    references = language_references(docs, rules, text, lang)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _languages(batch.column(2))
            for block in text_blocks(batch.column(1)):
                own = slice(block.first, block.first + len(block))
                found = measure(block, rules.window)
                out = {m: found[m].astype(np.int64) for m in METRICS} | verdict(found, langs[own], references, rules)
                yield pa.record_batch([batch.column(0)[own], *map(pa.array, out.values())], [key, *out])

    rows = docs.select(F.col(key), F.col(text).cast("string"), F.col(lang).cast("string"))
    return rows.mapInArrow(judge, f"`{key}` {rows.schema[0].dataType.simpleString()}, {VERDICT_SCHEMA}")


def keep_good_documents(docs: DataFrame, rules: Rules = Rules(), text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    references = language_references(docs, rules, text, lang)
    at, lang_at = docs.columns.index(text), docs.columns.index(lang)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _languages(batch.column(lang_at))
            for block in text_blocks(batch.column(at)):
                own = slice(block.first, block.first + len(block))
                kept = verdict(measure(block, rules.window), langs[own], references, rules)["kept"]
                yield batch[own].filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)


def run_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of the ``documents`` table."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
