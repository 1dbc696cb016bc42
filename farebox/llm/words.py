"""Words, hashes and word windows of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D).
Texts are worked on in blocks of bounded size; a text longer than the bound is a
block of its own and is never cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Text bytes worked on at once.
BLOCK_BYTES = 4 << 20
#: Longer words are hashed one at a time.
LONG_WORD = 512

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half the output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class TextBlock:
    """Some texts joined in one byte array; ``bounds`` has one entry more than there are texts."""

    data: np.ndarray
    bounds: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word, and the byte after its last."""
        word = np.zeros(len(self.data) + 1, bool)
        np.logical_not(_SPACE[self.data], out=word[:-1])
        edge = np.empty(len(word), bool)
        edge[0] = word[0]
        np.not_equal(word[1:], word[:-1], out=edge[1:])
        cuts = self.bounds[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(self.data))])
        split = cuts[word[cuts] & word[cuts - 1]]  # a text starts right after another's last word
        edges = np.flatnonzero(edge)
        if len(split):
            edges = np.sort(np.concatenate([edges, split, split]))
        return edges[::2], edges[1::2]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Index of each text's first word, then the number of words."""
        return np.searchsorted(self.spans[0], self.bounds)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        starts, ends = self.spans
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        size = ends - starts
        out = size.astype(np.uint64) * _ODD
        todo, done = np.flatnonzero(size <= LONG_WORD), 0
        while len(todo):
            left = size[todo] - done
            part = eights[starts[todo] + done] & _LOW_BYTES[np.minimum(left, 8)]
            out[todo] = mix(out[todo] + part * _ODD)
            done += 8
            todo = todo[left > 8]
        for i in np.flatnonzero(size > LONG_WORD):
            digest = hashlib.blake2b(self.data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        return out

    def words(self) -> pa.Array:
        """The words as Arrow binary values that share the block's bytes."""
        starts, ends = self.spans
        offsets = np.empty(2 * len(starts) + 1, np.int64)
        offsets[0:-1:2], offsets[1::2], offsets[-1] = starts, ends, len(self.data)
        both = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(self.data)])
        return both.take(pa.array(np.arange(0, 2 * len(starts), 2)))


def text_blocks(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a column of texts into blocks; a null counts as an empty text. ``lower`` lower-cases A to Z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        own = data[offsets[first]:offsets[last]]
        yield TextBlock(_LOWER[own] if lower else own, offsets[first:last + 1] - offsets[first], first)
        first = last


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` values in a row; windows may span texts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, have, power, size = None, 0, hashes, 1
    while True:  # joins windows whose widths are the powers of two in width
        if width & size:
            out = power[:n] if out is None else out[:n] * np.uint64(pow(_STEP, size, 1 << 64)) + power[have:have + n]
            have += size
        if 2 * size > width:
            return mix(out)
        power = power[:-size] * np.uint64(pow(_STEP, size, 1 << 64)) + power[size:]
        size *= 2


def windows_inside(word_bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows that lie within one text, and each window's text."""
    count = np.maximum(np.diff(word_bounds) - width + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    before = np.cumsum(count) - count
    return np.arange(len(text)) - before[text] + word_bounds[:-1][text], text
