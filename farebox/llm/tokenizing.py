"""Token ids of many texts at once, with a byte-pair tokenizer of the tokenizers library.

Encoding text by text spends most time on words seen before. Here a block of texts
is cut into small units, each distinct unit is encoded once, and the ids are put
together by numpy. The cuts lie only where the tokenizers' own rules always cut:
before the white space after a word, and between letters and ASCII marks. The ids
are therefore those of the whole texts. A text with a special token's string or
with white space beyond ASCII, which may join both sides of a cut, is encoded whole.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa

from farebox.llm.words import _SPACE, TextBlock

#: UTF-8 of white space beyond ASCII, and control characters that some rules count as white space.
_OTHER_SPACE = rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"

_LETTER, _MARK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = _MARK
_KIND[48:58] = _KIND[39] = 0  # digits and the apostrophe stay with what stands beside them
_KIND[65:91] = _KIND[97:123] = _LETTER
#: Second bytes of the Latin-1 letters, which start with 0xC3; the two others are signs.
_LATIN = np.zeros(256, bool)
_LATIN[0x80:0xC0] = True
_LATIN[[0x97, 0xB7]] = False


class TextEncoder:
    """Encodes blocks of texts with the tokenizer in one file, without special tokens added."""

    #: Distinct units whose ids a Python worker remembers.
    remembered = 500_000

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_space = bool(self._encode(" "))
        self.runs = Tokenizer(self.tokenizer.model)
        if self._encode("A") == self._encode("a"):
            self.runs.normalizer = normalizers.Lowercase()
        self.runs.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split("\n", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile(b"|".join([*special, *[_OTHER_SPACE] * self.keeps_space]) or b"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _units(self, block: TextBlock) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The units to encode, whether each is a run of letters, and the number of units in each text."""
        data = block.data
        kind = _KIND[data]
        latin = np.flatnonzero((data[:-1] == 0xC3) & _LATIN[data[1:]])
        kind[latin] = kind[latin + 1] = _LETTER
        space = _SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ((kind[1:] | kind[:-1]) == _LETTER | _MARK) & (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        cut[1:-1] |= space[1:] & ~space[:-1]
        if not self.keeps_space:
            cut[1:-1] |= space[:-1] & ~space[1:]
        cut[block.bounds[:-1]] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        offsets = np.append(starts, len(data))
        units = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        in_run = kind == _LETTER
        if self.keeps_space:  # one leading space belongs to the run
            lead = starts[:-1] if len(starts) and starts[-1] + 1 >= len(data) else starts
            in_run[lead[(data[lead] == 32) & in_run[lead + 1]]] = True
        run = np.logical_and.reduceat(in_run, starts) if len(starts) else np.zeros(0, bool)
        if not self.keeps_space:
            filled = ~space[starts]
            per_text = np.diff(np.concatenate([[0], np.cumsum(filled)])[np.searchsorted(starts, block.bounds)])
            return units.filter(pa.array(filled)), run[filled], per_text
        return units, run, np.diff(np.searchsorted(starts, block.bounds))

    def _learn(self, units: list[bytes], is_run: np.ndarray) -> None:
        """Remember the ids of new units."""
        runs = [u for u, r in zip(units, is_run) if r]
        others = [u for u, r in zip(units, is_run) if not r]
        own = self.runs.encode(b"\n".join(runs).decode(), add_special_tokens=False)
        sizes = np.bincount(np.array(own.word_ids, np.int64), minlength=len(runs)) if runs else np.zeros(0, np.int64)
        rest = [self._encode(u.decode()) for u in others]
        start = len(self.known)
        self.known.update(zip(runs + others, range(start, start + len(units))))
        self.ids = np.concatenate([self.ids, np.array(own.ids, np.uint32), *[np.array(r, np.uint32) for r in rest]])
        self.sizes = np.concatenate([self.sizes, sizes, np.array([len(r) for r in rest], np.int64)])

    def encode(self, block: TextBlock, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's texts in order, ``end_id`` after each text, and each text's number of ids."""
        units, is_run, per_text = self._units(block)
        coded = units.dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        if len(self.known) > self.remembered:
            self._forget()
        at = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        if (new := np.flatnonzero(at < 0)).size:
            run_of = np.zeros(len(distinct), bool)
            run_of[codes] = is_run
            self._learn([distinct[i] for i in new], run_of[new])
            at[new] = [self.known[distinct[i]] for i in new]
        size = self.sizes[at][codes]
        before = np.cumsum(size) - size
        flat = self.ids[np.repeat((np.cumsum(self.sizes) - self.sizes)[at][codes] - before, size) + np.arange(int(size.sum()))]
        bounds = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(per_text)])]
        found = np.array([m.start() for m in self.whole.finditer(block.data)], np.int64)
        if len(found):
            texts = np.split(flat, bounds[1:-1])
            for i in np.unique(np.searchsorted(block.bounds, found, "right") - 1):
                text = block.data[block.bounds[i]:block.bounds[i + 1]].tobytes()
                texts[i] = np.array(self._encode(text.decode()), np.uint32)
            flat, bounds = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
        lengths = np.diff(bounds) + 1
        out = np.full(len(flat) + len(block), end_id, np.uint32)
        kept = np.ones(len(out), bool)
        kept[np.cumsum(lengths) - 1] = False
        out[kept] = flat
        return out, lengths


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path)


def checksums(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each run of ids as little-endian unsigned 32-bit integers."""
    data = memoryview(ids.astype("<u4").tobytes())
    return np.array([zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(starts.tolist(), lengths.tolist())], np.int64)
