"""Elias-Fano coding of increasing numbers: about two bits each more than the lowest bits.

Every number is cut in two. The low bits are stored as they are; the high bits become a bit
vector in which the i-th one stands at position ``high + i``. The position of every 256th one
is kept, so that a single number is found by reading a few bytes after it.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<qIBI")  # first number, count, low bits, bytes of the high part
STEP = 256


def encode(values: np.ndarray) -> bytes:
    """``values`` must not decrease."""
    values = np.asarray(values, np.int64)
    if not len(values):
        return HEADER.pack(0, 0, 0, 0)
    rest = (values - values[0]).astype(np.uint64)
    low_bits = max(0, int(rest[-1]) // len(rest)).bit_length()
    places = np.arange(low_bits, dtype=np.uint64)
    low = np.packbits(((rest[:, None] >> places) & np.uint64(1)).astype(np.uint8), bitorder="little")
    ones = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(rest))
    high = np.zeros(ones[-1] + 1, np.uint8)
    high[ones] = 1
    high = np.packbits(high, bitorder="little")
    return HEADER.pack(values[0], len(values), low_bits, len(high)) + ones[::STEP].astype("<u4").tobytes() + low.tobytes() + high.tobytes()


class Sequence:
    """Numbers read from what ``encode`` made, at ``offset`` in ``data``."""

    def __init__(self, data: bytes | memoryview, offset: int = 0):
        self.first, self.count, self.low_bits, n_high = HEADER.unpack_from(data, offset)
        at = offset + HEADER.size
        self.samples = np.frombuffer(data, "<u4", -(-self.count // STEP), at)
        at += self.samples.nbytes
        self.low = np.frombuffer(data, np.uint8, -(-self.count * self.low_bits // 8), at)
        at += self.low.nbytes
        self.high = np.frombuffer(data, np.uint8, n_high, at)
        self.end = at + n_high

    def __len__(self) -> int:
        return self.count

    def _low(self, i: int, stop: int) -> np.ndarray:
        bits = np.arange(i * self.low_bits, stop * self.low_bits)
        found = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1
        return found.reshape(stop - i, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """The i-th number, by selecting the i-th one from the nearest sample on."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        start, left = int(self.samples[i // STEP]), i % STEP
        at, width = start >> 3, 64
        while True:
            bits = np.unpackbits(self.high[at : at + width], bitorder="little")
            ones = np.flatnonzero(bits[start & 7 :])
            if len(ones) > left:
                return int((start + ones[left] - i) << self.low_bits) + int(self._low(i, i + 1)[0]) + self.first
            width *= 4

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        return ((ones - np.arange(self.count)) << self.low_bits) + self._low(0, self.count) + self.first
