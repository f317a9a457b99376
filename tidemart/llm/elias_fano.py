"""Elias-Fano coding of ascending integers with constant-time selection.

Each value is split: the low bits are packed as they are, the high bits
become gaps in a bit vector with one set bit for each value. Value i is
found from the place of the i-th set bit, which a sampled table of places
makes a short scan. The space is about 2 + log2(largest / count) bits a value.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<IBQ")
SAMPLE = 256


def _pack(values: np.ndarray, width: int) -> bytes:
    bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def encode(values: np.ndarray) -> bytes:
    """Code ascending non-negative integers (repeats allowed)."""
    values = np.asarray(values, dtype=np.uint64)
    count, largest = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (largest // max(count, 1)).bit_length() - 1)
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(places[-1]) + 1 if count else 0, dtype=np.uint8)
    high[places] = 1
    low = _pack(values & np.uint64((1 << width) - 1), width) if width else b""
    return (_HEADER.pack(count, width, len(low)) + places[::SAMPLE].astype("<u4").tobytes() + low
            + np.packbits(high, bitorder="little").tobytes())


class Boundaries:
    """Read access to a coded sequence without decoding all of it."""

    def __init__(self, code: bytes) -> None:
        self.count, self.width, low_bytes = _HEADER.unpack_from(code)
        samples = -(-self.count // SAMPLE)
        start = _HEADER.size
        self._samples = np.frombuffer(code, "<u4", samples, start)
        self._low = np.frombuffer(code, np.uint8, low_bytes, start + 4 * samples)
        self._high = np.frombuffer(code, np.uint8, offset=start + 4 * samples + low_bytes)

    def __len__(self) -> int:
        return self.count

    def select(self, i: int) -> int:
        """The i-th value."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place, missing = int(self._samples[i // SAMPLE]), i % SAMPLE
        byte = place // 8
        bits = int(self._high[byte]) >> place % 8 << place % 8
        while missing >= bits.bit_count():
            missing -= bits.bit_count()
            byte += 1
            bits = int(self._high[byte])
        for _ in range(missing):
            bits &= bits - 1
        place = byte * 8 + (bits & -bits).bit_length() - 1
        first = i * self.width
        chunk = int.from_bytes(self._low[first // 8:(first + self.width + 7) // 8].tobytes(), "little")
        return (place - i) << self.width | chunk >> first % 8 & (1 << self.width) - 1

    def all(self) -> np.ndarray:
        """Every value, decoded at once."""
        places = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:self.count]
        high = (places - np.arange(self.count)).astype(np.uint64) << np.uint64(self.width)
        if not self.width:
            return high
        bits = np.unpackbits(self._low, bitorder="little")[:self.count * self.width].reshape(-1, self.width).astype(np.uint64)
        return high | (bits << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
