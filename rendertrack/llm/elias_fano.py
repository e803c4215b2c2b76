"""Elias-Fano coding of non-decreasing integers.

Each value is split in two. The low bits are stored as they are; the high
parts are written in unary as one bitmap with a set bit per value. That takes
about ``2 + log2(universe / count)`` bits a value, and any single value can be
read without decoding the others: the place of its set bit in the bitmap
(``select``) gives its high part.
"""

from __future__ import annotations

import struct

import numpy as np

#: A select sample is kept for every so many values.
SAMPLE_EVERY = 256

_HEADER = struct.Struct("<QQB7x")


def encode(values: np.ndarray, universe: int) -> bytes:
    """Code non-decreasing ``values``, each from 0 to ``universe``."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    low_bits = max(0, (universe // n).bit_length() - 1) if n else 0
    places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    bitmap = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    bitmap[places] = 1
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    parts = (
        _HEADER.pack(n, universe, low_bits),
        places[::SAMPLE_EVERY].astype("<u4").tobytes(),
        np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
        np.packbits(bitmap, bitorder="little").tobytes(),
    )
    return b"".join(parts)


class Values:
    """Read access to coded values: ``len``, ``[i]`` and :meth:`all`."""

    def __init__(self, data: bytes):
        self.n, self.universe, self.low_bits = _HEADER.unpack_from(data)
        samples = -(-self.n // SAMPLE_EVERY)
        low_bytes = -(-self.n * self.low_bits // 8)
        at = _HEADER.size
        self.samples = np.frombuffer(data, "<u4", samples, at)
        at += 4 * samples
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        self.high = np.frombuffer(data, np.uint8, offset=at + low_bytes)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        first = i * self.low_bits
        window = self.low[first // 8 : (first + self.low_bits + 7) // 8]
        low = int.from_bytes(window.tobytes(), "little") >> first % 8 & (1 << self.low_bits) - 1
        return (self._select(i) - i << self.low_bits) | low

    def _select(self, i: int) -> int:
        """Place of the i-th set bit, searched from the sample before it."""
        sample, more = divmod(i, SAMPLE_EVERY)
        start = int(self.samples[sample]) // 8
        last = sample + 1 == len(self.samples)
        stop = None if last else int(self.samples[sample + 1]) // 8 + 1
        bits = np.unpackbits(self.high[start:stop], bitorder="little")
        bits[: int(self.samples[sample]) % 8] = 0
        return start * 8 + int(np.flatnonzero(bits)[more])

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        high = (places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little")
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return high + (bits.reshape(self.n, self.low_bits) * weights).sum(1, dtype=np.uint64)
