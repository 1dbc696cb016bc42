"""A compact language model that mixes the predictions of several hashed contexts.

Texts are modelled as their lower-cased words, joined by single spaces and closed by an
end mark. Each byte is written as one or two symbols of five bits, and each bit is
predicted from three contexts: the last three symbols, the last five, and the word so
far. A context's prediction is the log odds of the bit, from counts over the training
texts in a table of fixed size, where long contexts are hashed to slots.

The log odds are combined by weights, a set for each position in the symbol, and
refined by an offset for each position in the code tree. Weights and offsets start
equal for every stretch of text and are corrected after each bit by the error of its
prediction, so the model adapts to the text as it reads. Stretches are read side by
side as numpy vectors. All choices add up to one, so the sum of the logarithms is the
logarithm of the text's probability.
"""

from __future__ import annotations

import numpy as np

from farebox.llm.words import TextBlock, mix

#: Slots of each context's table, and counters altogether; a slot has one counter for each symbol.
SLOT_BITS = (15, 18, 19)
FIRST_SLOT = np.concatenate([[0], np.cumsum([1 << b for b in SLOT_BITS])])
N_COUNTERS = int(FIRST_SLOT[-1]) * 32
#: Symbols that are read from the same starting weights.
STRETCH = 512
#: Stretches that are read side by side; fewer cost more in calls, more in memory.
LANES = 10_000
#: Steps whose symbols and slots are fetched together.
AHEAD = 16

_SPACE = 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PLACED = mix(np.arange(1, 64 * 32 + 1, dtype=np.uint64))
_DIRECT = "abcdefghiklmnoprstuvwy"
_FIRST = (24 + (np.arange(258) >> 5)).astype(np.int32)
_SECOND = (np.arange(258) & 31).astype(np.int32)
_SIZE = np.full(258, 2)
for _i, _c in enumerate([257, 256, *map(ord, _DIRECT)]):  # 256 and 257 stand for a space and the end
    _FIRST[_c], _SIZE[_c] = _i, 1

#: For each bit of a symbol, by symbol: its node in the code tree, and its value.
_NODES = np.array([[(32 + symbol) >> (5 - depth) for symbol in range(32)] for depth in range(5)])
_BITS = np.array([[symbol >> (4 - depth) & 1 for symbol in range(32)] for depth in range(5)], np.float32)

START_WEIGHTS, WEIGHT_RATE, OFFSET_RATE = (0.2, 0.55, 0.3), 0.01, 0.02
ODDS_STEP, SHRINK, UNSEEN = 0.07, 0.4, 0.02


def symbols(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts of a block, and the bounds of each text."""
    starts, ends = block.spans
    size, text = ends - starts, block.text_of_word
    n_words = np.diff(block.word_bounds)
    empty_before = np.cumsum(n_words == 0) - (n_words == 0)
    first = np.cumsum(size + 1) - (size + 1) + empty_before[text]  # where each word goes
    codes = np.full(int((size + 1).sum()) + int((n_words == 0).sum()), 257)
    codes[np.repeat(first - np.cumsum(size) + size, size) + np.arange(int(size.sum()))] = block.data[np.repeat(starts - np.cumsum(size) + size, size) + np.arange(int(size.sum()))]
    inner = np.ones(len(size), bool)
    inner[block.word_bounds[1:][n_words > 0] - 1] = False
    codes[(first + size)[inner]] = 256
    width = _SIZE[codes]
    at = np.cumsum(width) - width
    out = np.empty(int(width.sum()), np.int32)
    out[at] = _FIRST[codes]
    two = width == 2
    out[at[two] + 1] = _SECOND[codes[two]]
    text_ends = np.flatnonzero(codes == 257)
    return out, np.concatenate([[0], at[text_ends] + 1])


def _contexts(stream: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """For each symbol and context, the first counter of the context's slot."""
    n = len(stream)
    recent = np.zeros(n, np.int64)
    for back in range(5, 0, -1):
        recent <<= 5
        recent[back:] |= stream[:-back]
    for early in range(5):  # a text starts without a past
        at = bounds[:-1] + early
        recent[at[at < bounds[1:]]] &= (1 << 5 * early) - 1
    # the word so far: random numbers for each symbol and its place, added up since the last space
    breaks = np.append(True, stream[:-1] <= _SPACE)
    breaks[2:] &= stream[:-2] < 24  # else it is the second half of a byte
    breaks[bounds[:-1]] = True
    breaks = np.flatnonzero(breaks)
    length = np.diff(np.append(breaks, n))
    since = np.minimum(np.arange(n) - np.repeat(breaks, length), 63)
    total = np.cumsum(_PLACED[since * 32 + stream])
    total = np.concatenate([np.zeros(1, np.uint64), total[:-1]])
    so_far = total - np.repeat(total[breaks], length)
    hashed = [(h * _SPREAD >> np.uint64(64 - bits)).astype(np.int64) for h, bits in ((recent.astype(np.uint64), SLOT_BITS[1]), (so_far, SLOT_BITS[2]))]
    return [(slot + first) * 32 for slot, first in zip((recent & 0x7FFF, *hashed), FIRST_SLOT)]


def count_symbols(block: TextBlock, counts: np.ndarray) -> None:
    """Add a block's symbols to the counters."""
    stream, bounds = symbols(block)
    for slot in _contexts(stream, bounds):
        np.add.at(counts, slot + stream, counts.dtype.type(1))


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of the next bit at each node of the code tree, in steps of ``ODDS_STEP``, for whole slots of counters."""
    level = counts.reshape(-1, 32).astype(np.float32)
    out = np.zeros_like(level)
    for depth in range(4, -1, -1):
        zero, one = level[:, ::2], level[:, 1::2]
        out[:, 1 << depth:2 << depth] = np.log((one + UNSEEN) / (zero + UNSEEN)) * ((zero + one) / (zero + one + SHRINK))
        level = zero + one
    return np.rint(np.clip(out / ODDS_STEP, -127, 127)).astype(np.int8).ravel()


def _read_stretches(stream: np.ndarray, slots: list[np.ndarray], table: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The log10 probability of each stretch of symbols; stretches come longest first and are read side by side.

    The bits of a symbol have weights and offsets of their own, so all five are predicted at once.
    """
    lanes = len(start)
    weights = np.empty((len(slots), 5, lanes), np.float32)
    weights[:] = np.array(START_WEIGHTS, np.float32)[:, None, None] * ODDS_STEP
    offsets, lane = np.zeros(32 * lanes, np.float32), np.arange(lanes) * 32
    total = np.zeros(lanes)
    one, rate, offset_rate = np.float32(1), np.float32(WEIGHT_RATE * ODDS_STEP ** 2), np.float32(OFFSET_RATE)
    active = lanes - np.searchsorted(length[::-1], np.arange(1, int(length[0]) + 1))
    for step, n in enumerate(active):
        if step % AHEAD == 0:  # neighbours in a text share memory, so a few steps are fetched at once
            at = np.minimum(start[:n, None] + np.arange(step, step + AHEAD), len(stream) - 1)
            symbols_ahead = np.ascontiguousarray(stream[at].T)
            slots_ahead = np.stack([slot[at].T for slot in slots], axis=1)
        symbol = symbols_ahead[step % AHEAD, :n]
        node, bit = _NODES.take(symbol, axis=1), _BITS.take(symbol, axis=1)
        odds = table.take(slots_ahead[step % AHEAD, :, :n], mode="clip").view(np.int8).reshape(len(slots), -1)  # a slot comes from far memory once
        place = np.add(lane[:n], node, out=node)
        inputs = odds.take(place, axis=1, mode="clip").astype(np.float32)
        offset = offsets.take(place, mode="clip")
        own = weights[:, :, :n]
        mixed = np.negative(offset)
        for weighted in own * inputs:
            mixed -= weighted
        np.exp(mixed, out=mixed)
        mixed += one
        error = np.subtract(bit, np.reciprocal(mixed, out=mixed), out=mixed)
        chance = np.multiply.reduce(one - np.abs(error), axis=0)
        offset += error * offset_rate
        offsets[place] = offset
        error *= rate
        own += np.multiply(inputs, error, out=inputs)
        total[:n] += np.log10(np.maximum(chance, np.float32(1e-30)))
    return total


def log10_probabilities(block: TextBlock, table: np.ndarray) -> np.ndarray:
    """The log10 probability of each text of a block."""
    stream, bounds = symbols(block)
    slots = [first >> 5 for first in _contexts(stream, bounds)]
    size = np.diff(bounds)
    pieces = -(-size // STRETCH)
    text = np.repeat(np.arange(len(size)), pieces)
    start = bounds[:-1][text] + (np.arange(len(text)) - (np.cumsum(pieces) - pieces)[text]) * STRETCH
    length = np.minimum(bounds[1:][text] - start, STRETCH)
    order = np.argsort(-length, kind="stable")
    total = [_read_stretches(stream, slots, table.view("V32"), start[some], length[some]) for some in np.split(order, range(LANES, len(order), LANES))
             if len(some)]
    return np.bincount(text[order], np.concatenate([np.zeros(0), *total]), minlength=len(size))
