"""Adaptive range coder for token ids with context mixing.

A block lists its distinct ids once and codes each id's place in that list, four
bits at a time.  Three models count which four bits follow: given this id's bits
so far, given those and the id before, and given those and the two ids before.
The better known a longer context is, the more its counts say in the mixed
prediction.  Every model learns as it goes and starts empty, so each block can
be read alone.

The ids of a block are dealt to lanes, runs of equal length that share the
models but have a code stream each.  NumPy works on one id of all lanes at a
time.  All counts are whole numbers that float32 holds exactly, so that writer
and reader predict the same.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Number of ids, their checksum, number of distinct ids, lanes.
HEADER = struct.Struct("<IIII")
CONTEXTS = 1 << 18
LANE_IDS, MAX_LANES = 256, 4096
GAIN, MAX_TOTAL = 16, 8192
#: How many sightings a shorter context's prediction is worth in a longer one's.
DOUBT = np.float32(12 * GAIN)
ONES, BELOW = np.ones((16, 1), np.float32), np.triu(np.ones((16, 16), np.float32))
WORD, TOP, TINY = np.uint64(16), np.uint64(48), np.uint64(2**32)


class _Models:
    """Counts of the 16 possible next digits, in each context of each order."""

    def __init__(self, lanes: int) -> None:
        self.counts = np.zeros((3 * CONTEXTS, 16), np.float32)
        self.flat = self.counts.reshape(-1)
        self.last = self.second = np.zeros(lanes, np.int64)

    def start(self) -> None:
        pair = self.last * 0x9E3779B1 + self.second * 0x85EBCA6B + 0x27D4EB2F
        self.orders = np.stack((np.zeros_like(pair), self.last * 0x2545F491 + 1, pair))

    def predict(self, node: np.ndarray) -> np.ndarray:
        """Where each digit's share of 65536 ends."""
        mixed = (self.orders + node) * 0x165667B19E3779F9
        self.rows = (mixed >> 40) & (CONTEXTS - 1)
        self.rows += [[0], [CONTEXTS], [2 * CONTEXTS]]
        counts = self.counts.take(self.rows, axis=0)
        self.totals = (counts @ ONES)[:, :, 0]
        # An order's counts and DOUBT times the shorter order's chances, over their total, nested three deep.
        weight, chances = np.float32(1), np.float32(0)
        for order in (2, 1, 0):
            weight = weight / (self.totals[order] + DOUBT)
            counts[order] *= weight[:, None]
            chances = chances + counts[order]
            weight = weight * DOUBT
        chances += (weight / np.float32(16))[:, None]
        chances *= np.float32(65500)
        return np.floor(chances + np.float32(1)) @ BELOW

    def learn(self, digit: np.ndarray) -> None:
        # Lanes in the same context write the same place; the last one stays.
        self.flat[self.rows * 16 + digit] += GAIN
        full = self.rows[self.totals > MAX_TOTAL]
        if len(full):
            self.counts[full] = np.floor(self.counts[full] / 2)

    def end(self, places: np.ndarray) -> None:
        self.last, self.second = places, self.last


def _shape(count: int, distinct: int) -> tuple[int, int]:
    """Lanes of a block and digits of a place."""
    return max(1, min(MAX_LANES, count // LANE_IDS)), max(1, -(-max(0, distinct - 1).bit_length() // 4))


def _narrow(low: np.ndarray, high: np.ndarray, ends: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each lane's interval that belongs to its digit."""
    unit = (high - low) >> WORD
    each = np.arange(len(digit))
    start = np.where(digit > 0, ends[each, digit - 1], 0).astype(np.uint64)
    return low + unit * start, low + unit * ends[each, digit].astype(np.uint64) - np.uint64(1)


def _ready(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Lanes whose next 16 bits are known.

    An interval that has become tiny around a border is cut to its larger side,
    in writer and reader alike, so that it never runs out of room.
    """
    is_open = (low ^ high) >> TOP > 0
    tiny = np.flatnonzero(is_open & (high - low < TINY))
    if len(tiny):
        border = (high[tiny] >> TOP) << TOP
        upper = high[tiny] - border >= border - low[tiny]
        low[tiny], high[tiny] = np.where(upper, border, low[tiny]), np.where(upper, high[tiny], border - np.uint64(1))
        is_open[tiny] = False
    return np.flatnonzero(~is_open)


def encode(ids: np.ndarray) -> bytes:
    """One block of ids below 2**32."""
    ids = np.ascontiguousarray(ids, "<u4")
    distinct, places = np.unique(ids, return_inverse=True)
    lanes, digits = _shape(len(ids), len(distinct))
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[: len(ids)] = places
    models = _Models(lanes)
    low, high = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    owners, codes = [], []
    for row in np.ascontiguousarray(table.reshape(lanes, steps).T):
        models.start()
        node = np.ones(lanes, np.int64)
        for shift in range(4 * digits - 4, -1, -4):
            digit = (row >> shift) & 15
            low, high = _narrow(low, high, models.predict(node), digit)
            models.learn(digit)
            node = 16 * node + digit
            done = _ready(low, high)
            owners.append(done.astype(np.uint16))
            codes.append((low[done] >> TOP).astype("<u2"))
            low[done] <<= WORD
            high[done] = (high[done] << WORD) | np.uint64(0xFFFF)
        models.end(row)
    for shift in (48, 32, 16, 0):
        owners.append(np.arange(lanes, dtype=np.uint16))
        codes.append((high >> np.uint64(shift)).astype("<u2"))
    owner = np.concatenate(owners)
    coded = np.concatenate(codes)[np.argsort(owner, kind="stable")]
    sizes = np.bincount(owner, minlength=lanes).astype("<u4")
    header = HEADER.pack(len(ids), zlib.crc32(ids.tobytes()), len(distinct), lanes)
    return header + distinct.tobytes() + sizes.tobytes() + coded.tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if they don't match its checksum."""
    count, checksum, n_distinct, lanes = HEADER.unpack_from(block)
    distinct = np.frombuffer(block, "<u4", n_distinct, HEADER.size)
    sizes = np.frombuffer(block, "<u4", lanes, HEADER.size + 4 * n_distinct).astype(np.int64)
    coded = np.frombuffer(block, "<u2", -1, HEADER.size + 4 * (n_distinct + lanes)).astype(np.uint64)
    digits, steps = _shape(count, n_distinct)[1], -(-count // lanes)
    at = np.cumsum(sizes) - sizes
    value = np.zeros(lanes, np.uint64)
    for _ in range(4):
        value = (value << WORD) | coded[at]
        at += 1
    table = np.empty((steps, lanes), np.int64)
    models = _Models(lanes)
    low, high = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    for step in range(steps):
        models.start()
        node = np.ones(lanes, np.int64)
        for _ in range(digits):
            ends = models.predict(node)
            share = ((value - low) // np.maximum((high - low) >> WORD, np.uint64(1))).astype(np.float32)
            digit = np.minimum(((ends <= share[:, None]) @ ONES)[:, 0].astype(np.int64), 15)
            low, high = _narrow(low, high, ends, digit)
            models.learn(digit)
            node = 16 * node + digit
            done = _ready(low, high)
            low[done] <<= WORD
            high[done] = (high[done] << WORD) | np.uint64(0xFFFF)
            value[done] = (value[done] << WORD) | coded[np.minimum(at[done], len(coded) - 1)]
            at[done] += 1
        table[step] = node - (1 << 4 * digits)
        models.end(table[step])
    ids = distinct[np.minimum(table.T.ravel()[:count], max(0, n_distinct - 1))]
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("the block's ids do not match its checksum")
    return ids
