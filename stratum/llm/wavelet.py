"""Wavelet matrix: a sequence of numbers as bit-planes that answer access, count and position queries.

The top bit of every number forms the first plane; the numbers are then
partitioned by it, zeros first, the next bit forms the next plane, and so on.
Counts of ones before each block of a plane make rank cheap.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_BITS = 512
HEADER = "<4sQB"
MAGIC = b"WVM1"


class WaveletMatrix:
    def __init__(self, length: int, planes: list[np.ndarray]):
        """``planes``: packed bits, the most significant first."""
        self.length, self.planes = length, planes
        self.ones_before, self.zeros = [], []
        for plane in planes:
            padded = np.zeros(-(-len(plane) * 8 // BLOCK_BITS) * BLOCK_BITS // 8, dtype=np.uint8)
            padded[: len(plane)] = plane
            ones = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(axis=1, dtype=np.int64)
            self.ones_before.append(np.concatenate([[0], np.cumsum(ones)]))
            self.zeros.append(length - int(self.ones_before[-1][-1]))

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for bit in reversed(range(bits)):
            ones = (values & values.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(ones))
            if bit:
                values = values[np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)])]
        return cls(len(values), planes)

    def values(self) -> np.ndarray:
        """The whole sequence, by undoing the partitions from the last plane up."""
        found = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length).astype(bool)
            above = np.empty_like(found)
            above[np.flatnonzero(~ones)] = found[:zeros]
            above[np.flatnonzero(ones)] = found[zeros:] | found.dtype.type(1 << bit)
            found = above
        return found.astype(np.uint32)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK_BITS
        first, last = block * BLOCK_BITS // 8, end // 8
        count = int(self.ones_before[level][block]) + int(np.bitwise_count(self.planes[level][first:last]).sum())
        return count + (int(self.planes[level][last]) >> (8 - end % 8)).bit_count() if end % 8 else count

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> (7 - i % 8) & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a value before ``end`` lie after the last partition."""
        start = 0
        for level in range(len(self.planes)):
            before, until = self._ones(level, start), self._ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + before, self.zeros[level] + until
            else:
                start, end = start - before, end - until
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often a value occurs among the first ``end`` numbers; among all by default."""
        start, end = self._range(value, self.length if end is None else end)
        return end - start

    def select(self, value: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of a value, counted from 0."""
        if not 0 <= nth < self.rank(value):
            raise IndexError(f"{value} has no occurrence {nth}")
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, middle) > nth else (middle, high)
        return low

    def to_bytes(self) -> bytes:
        """The planes, compressed one by one."""
        parts = [zlib.compress(plane.tobytes(), 1) for plane in self.planes]
        sizes = struct.pack(f"<{len(parts)}Q", *map(len, parts))
        return struct.pack(HEADER, MAGIC, self.length, len(parts)) + sizes + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, length, levels = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        at, planes = struct.calcsize(HEADER) + 8 * levels, []
        for size in struct.unpack_from(f"<{levels}Q", data, struct.calcsize(HEADER)):
            planes.append(np.frombuffer(zlib.decompress(data[at : at + size]), dtype=np.uint8))
            at += size
        return cls(length, planes)
