"""Adaptive range coder for token ids, in blocks that are coded independently.

Ids are ranked by frequency over the ids coded together. In each block, two
tables that start empty remember the id last seen after the previous two ids and
after the previous one. Coded is whether one of these predictions is right or
else the magnitude of the id's rank, its exact rank following as plain bits. The
odds are a mix of order-0 counts and of counts for the present confidence in the
two predictions; all counts adapt as the block goes on.

All blocks of a call go forward together, one id at a time, as NumPy vectors.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096
MAGNITUDES = 17  # of ranks under 2^17 - 1
HIT2, HIT1, SYMBOLS = MAGNITUDES, MAGNITUDES + 1, MAGNITUDES + 2
SLOTS2, SLOTS1 = 2048, 1024
SURE = 3  # highest confidence in a prediction
#: Cumulative odds reach FULL in each table; one part order-0 and three parts by confidence stay below 2^16.
FULL, SHARE, ALL = (1 << 14) - 1, np.uint16(3), np.uint64(16)
TOP, LEAST, WORD = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)
#: For each symbol the odds that counts move towards when it comes; every symbol keeps at least one part.
_AIMS = np.where(np.arange(SYMBOLS + 1) <= np.arange(SYMBOLS)[:, None], np.arange(SYMBOLS + 1),
                 FULL - SYMBOLS + np.arange(SYMBOLS + 1)).astype(np.int16)

_ROW = np.dtype(("V", _AIMS.itemsize * (SYMBOLS + 1)))


class _Model:
    """Odds and predictions of each block. Encoder and decoder take the same steps with it."""

    def __init__(self, blocks: int):
        row = np.arange(blocks)
        self.base2, self.base1, self.base = row * SLOTS2, row * SLOTS1, row * (SURE + 1) ** 2
        self.after2, self.after1 = np.zeros(blocks * SLOTS2, np.int32), np.zeros(blocks * SLOTS1, np.int32)
        even = (np.arange(SYMBOLS + 1) * FULL // SYMBOLS).astype(np.int16)
        self.plain, self.mixed = np.tile(even, (blocks, 1)), np.tile(even, (blocks * (SURE + 1) ** 2, 1))
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def odds(self, n: int) -> np.ndarray:
        """Predict the next id of the first ``n`` blocks; cumulative odds of each symbol, from 0 to four times FULL."""
        last = self.last[:n]
        self.slot2 = self.base2[:n] + ((last * 40503 + self.before[:n] * 9973 >> 3) & (SLOTS2 - 1))
        self.slot1 = self.base1[:n] + (last & (SLOTS1 - 1))
        self.seen2, self.seen1 = self.after2.take(self.slot2), self.after1.take(self.slot1)
        self.guess2, self.guess1 = self.seen2 >> 2, self.seen1 >> 2
        self.context = self.base[:n] + (self.seen2 & SURE) * (SURE + 1) + (self.seen1 & SURE)
        self.own = self.mixed.take(self.context, axis=0)
        return self.own.view(np.uint16) * SHARE + self.plain[:n].view(np.uint16)

    def learn(self, ids: np.ndarray, symbols: np.ndarray) -> None:
        n = len(ids)
        aims = _AIMS.take(symbols, axis=0)
        self.plain[:n] += (aims - self.plain[:n]) >> 5
        # A row at a time is written as one value.
        self.mixed.view(_ROW)[self.context] = (self.own + ((aims - self.own) >> 4)).view(_ROW)
        fresh = ids << 2 | 1
        for table, slot, seen, guess in ((self.after2, self.slot2, self.seen2, self.guess2),
                                         (self.after1, self.slot1, self.seen1, self.guess1)):
            # Right: surer. Wrong: less sure, and replaced once hardly sure.
            table[slot] = np.where(guess == ids, seen + ((seen & SURE) < SURE), np.where((seen & SURE) > 1, seen - 1, fresh))
        self.before[:n], self.last[:n] = self.last[:n], ids


def _due(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Blocks whose interval must grow before the next id. One that straddles a boundary is cut at it."""
    settled = (low ^ (low + width)) < TOP
    due = settled | (width < LEAST)
    at = np.flatnonzero(due)
    if len(cut := at[~settled[at]]):
        width[cut] = (~low[cut] + np.uint64(1)) & (LEAST - np.uint64(1))
    return at


def encode(ids: np.ndarray) -> tuple[bytes, list[tuple[int, int, bytes]]]:
    """The ranked ids as bytes, and for each block its length, the crc32 of its ids, and its code."""
    values, counts = np.unique(ids, return_counts=True)
    ranked = values[np.argsort(-counts, kind="stable")].astype("<u4")
    ranks = np.zeros(int(values[-1]) + 1 if len(values) else 0, np.int32)
    ranks[ranked] = np.arange(1, len(ranked) + 1)  # from 1: 0 stands for nothing seen
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return b"", []
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = len(ids) - (blocks - 1) * BLOCK
    flat = np.zeros(blocks * BLOCK, np.int32)
    flat[:len(ids)] = ranks[ids]
    grid = np.ascontiguousarray(flat.reshape(blocks, BLOCK).T)
    del flat
    magnitude = np.floor(np.log2(np.maximum(np.arange(len(ranked) + 1), 1))).astype(np.int64)
    model = _Model(blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, ~np.uint64(0))
    out, filled = np.empty((blocks, 2 * BLOCK + 8), "<u2"), np.zeros(blocks, np.int64)
    row = np.arange(blocks)
    for t in range(sizes[0]):
        n = blocks if t < sizes[-1] else blocks - 1
        x = grid[t, :n]
        sums = model.odds(n)
        size = magnitude[x]
        symbols = np.where(model.guess2 == x, HIT2, np.where(model.guess1 == x, HIT1, size))
        missed = symbols < MAGNITUDES
        start, stop = sums[row[:n], symbols].astype(np.uint64), sums[row[:n], symbols + 1].astype(np.uint64)
        unit = width[:n] >> ALL
        w = unit * (stop - start) >> (size * missed).astype(np.uint64)
        a = low[:n] + unit * start + w * ((x - (1 << size)) * missed).astype(np.uint64)
        model.learn(x, symbols)
        due, some, wide = row[:n], a, w
        while len(at := _due(some, wide)):
            due, some, wide = due[at], some[at], wide[at]
            out[due, filled[due]] = some >> np.uint64(48)
            filled[due] += 1
            some, wide = some << WORD, wide << WORD
            a[due], w[due] = some, wide
        low[:n], width[:n] = a, w
    for k in range(4):
        out[row, filled + k] = low >> np.uint64(48 - 16 * k)
    raw = ids.astype("<u4")
    return ranked.tobytes(), [(int(sizes[i]), zlib.crc32(raw[i * BLOCK:i * BLOCK + sizes[i]]), out[i, :filled[i] + 4].tobytes())
                              for i in range(blocks)]


def decode(ranked: bytes, blocks: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids that :func:`encode` was given. Raises ValueError if a block's ids don't match its checksum.

    Any run of blocks can be decoded on its own; all but the last must be full.
    """
    if not blocks:
        return np.zeros(0, np.uint32)
    values = np.concatenate([[0], np.frombuffer(ranked, "<u4")]).astype(np.uint32)
    many, last = len(blocks), blocks[-1][0]
    codes = np.zeros((many, 2 * BLOCK + 8), np.uint16)  # a damaged block may run on, but not further
    for i, (_, _, data) in enumerate(blocks):
        codes[i, :len(data) // 2] = np.frombuffer(data, "<u2")
    model, taken = _Model(many), np.full(many, 4)
    low, width = np.zeros(many, np.uint64), np.full(many, ~np.uint64(0))
    code = np.zeros(many, np.uint64)
    for k in range(4):
        code = code << WORD | codes[:, k]
    grid = np.zeros((BLOCK, many), np.int32)
    row = np.arange(many)
    for t in range(blocks[0][0]):
        n = many if t < last else many - 1
        sums = model.odds(n)
        unit, a = width[:n] >> ALL, low[:n]
        place = np.minimum((code[:n] - a) // unit, np.uint64(4 * FULL - 1)).astype(np.uint16)
        symbols = (sums > place[:, None]).argmax(axis=1) - 1
        start, stop = sums[row[:n], symbols].astype(np.uint64), sums[row[:n], symbols + 1].astype(np.uint64)
        bits = np.where(symbols < MAGNITUDES, symbols, 0)
        w = unit * (stop - start) >> bits.astype(np.uint64)
        a = a + unit * start
        rest = np.minimum((code[:n] - a) // w, (1 << bits).astype(np.uint64) - np.uint64(1))
        a += w * rest
        x = np.where(symbols == HIT2, model.guess2, np.where(symbols == HIT1, model.guess1,
                                                             (1 << bits) + rest.astype(np.int64))).astype(np.int32)
        grid[t, :n] = np.minimum(x, len(values) - 1)
        model.learn(x, symbols)
        due, some, wide = row[:n], a, w
        while len(at := _due(some, wide)):
            due, some, wide = due[at], some[at] << WORD, wide[at] << WORD
            code[due] = code[due] << WORD | codes[due, taken[due]]
            taken[due] += 1
            a[due], w[due] = some, wide
        low[:n], width[:n] = a, w
    ids = values[np.ascontiguousarray(grid.T).reshape(-1)[:(many - 1) * BLOCK + last]]
    for i, (size, check, _) in enumerate(blocks):
        if zlib.crc32(ids[i * BLOCK:i * BLOCK + size].astype("<u4")) != check:
            raise ValueError(f"block {i} is damaged: its ids don't match their checksum")
    return ids
