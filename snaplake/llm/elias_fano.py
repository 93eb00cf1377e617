"""Elias-Fano coding of sorted numbers.

Each number is split: its lower bits are stored as they are, the upper ones as
the gaps between set bits of one long bit string.  That takes about two bits per
number more than the least possible, and any number can still be read on its own.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

HEADER = struct.Struct("<QBQQ")  # numbers, lower bits of each, bytes of lower and of upper bits
SAMPLE = 256  # the place of every 256th set bit is kept, so that select starts nearby


@dataclass(frozen=True)
class EliasFano:
    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values``: numbers from 0 to 2**64 - 1, none smaller than the one before."""
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(values[-1]).bit_length() - n.bit_length()) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), places[::SAMPLE].astype(np.uint32))

    def to_bytes(self) -> bytes:
        head = HEADER.pack(self.n, self.low_bits, len(self.low), len(self.high))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, memoryview]:
        """The coded numbers and what follows them in ``data``."""
        n, low_bits, low, high = HEADER.unpack_from(data)
        sizes = np.cumsum([HEADER.size, low, high, 4 * -(-n // SAMPLE)])
        parts = [data[a:b] for a, b in zip(sizes, sizes[1:])]
        return cls(n, low_bits, np.frombuffer(parts[0], np.uint8), np.frombuffer(parts[1], np.uint8),
                   np.frombuffer(parts[2], "<u4")), data[sizes[-1]:]

    def select(self, i: int) -> int:
        """The i-th number, reading only the bits around it."""
        place = int(self.samples[i // SAMPLE])
        byte, missing = place // 8, i % SAMPLE + 1
        first = int(self.high[byte]) >> place % 8 << place % 8
        while (ones := first.bit_count()) < missing:
            missing -= ones
            byte += 1
            first = int(self.high[byte])
        for _ in range(missing - 1):
            first &= first - 1  # drops the lowest set bit
        upper = 8 * byte + (first & -first).bit_length() - 1 - i
        start = i * self.low_bits
        chunk = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8].tobytes(), "little")
        return upper << self.low_bits | chunk >> start % 8 & (1 << self.low_bits) - 1

    def decode(self) -> np.ndarray:
        """All numbers."""
        upper = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (upper.astype(np.uint64) << np.uint64(self.low_bits)) | low
