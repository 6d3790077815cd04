"""Wavelet matrix: a token sequence stored as one compressed plane per bit of its ids.

Plane by plane from the highest bit, the sequence is split stably into the ids with a 0 and those
with a 1. Counting the ones before a position (rank) then leads from plane to plane, so a single
token, the occurrences of a token in a range, and the position of its n-th occurrence are found
without restoring the sequence.

File layout, all integers little-endian: magic ``WVM2``, then int64 for the number of ids, planes
and documents; the documents' lengths, then their keys (int64 each); per plane its number of zeros, the size of its
compressed bits (int64 each), and those bits, zstd-compressed and packed lowest bit first.
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np
import zstandard

MAGIC = b"WVM2"
BLOCK_BITS = 512
"""Ones are counted ahead for every block of this many bits."""


def pack(ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray | None = None) -> bytes:
    """The file for documents of the given lengths whose ids follow each other in ``ids``. Without
    ``keys`` the documents are numbered from 0."""
    keys = np.arange(len(lengths)) if keys is None else keys
    planes = max(1, int(ids.max(initial=0)).bit_length())
    level = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    compressor = zstandard.ZstdCompressor(level=1)
    out = [MAGIC, struct.pack("<qqq", len(ids), planes, len(lengths)), lengths.astype("<i8").tobytes(), keys.astype("<i8").tobytes()]
    for bit in range(planes - 1, -1, -1):
        ones = (level & level.dtype.type(1 << bit)) != 0
        zeros, split = len(level) - np.count_nonzero(ones), np.empty_like(level)
        np.compress(~ones, level, out=split[:zeros])
        np.compress(ones, level, out=split[zeros:])
        data = compressor.compress(np.packbits(ones, bitorder="little").tobytes())
        out += [struct.pack("<qq", zeros, len(data)), data]
        level = split
    return b"".join(out)


class _Plane:
    """The bits of one plane with rank and select."""

    def __init__(self, packed: bytes, size: int, zeros: int):
        self.packed, self.size, self.zeros = np.frombuffer(packed, dtype=np.uint8), size, zeros

    @property
    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size, bitorder="little").view(bool)

    @cached_property
    def ones_before_block(self) -> np.ndarray:
        padded = np.zeros(-(-self.size // BLOCK_BITS) * BLOCK_BITS // 8, dtype=np.uint8)
        padded[: len(self.packed)] = self.packed
        ones = np.bitwise_count(padded.reshape(-1, BLOCK_BITS // 8)).sum(axis=1, dtype=np.int64)
        return np.concatenate(([0], np.cumsum(ones)))

    def bit(self, i: int) -> int:
        return int(self.packed[i >> 3] >> (i & 7)) & 1

    def rank(self, bit: int, i: int) -> int:
        """How many of the first ``i`` bits equal ``bit``."""
        block = i // BLOCK_BITS
        part = self.packed[block * BLOCK_BITS // 8 : (i + 7) >> 3]
        ones = int(self.ones_before_block[block]) + int(
            np.unpackbits(part, count=i - block * BLOCK_BITS, bitorder="little").sum()
        )
        return ones if bit else i - ones

    def select(self, bit: int, n: int) -> int:
        """Position of the ``n``-th bit (from 0) that equals ``bit``."""
        ahead = self.ones_before_block
        if not bit:
            ahead = np.arange(len(ahead)) * BLOCK_BITS - ahead
        block = int(np.searchsorted(ahead, n, side="right")) - 1
        part = self.packed[block * BLOCK_BITS // 8 : (block + 1) * BLOCK_BITS // 8]
        bits = np.unpackbits(part, bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[n - int(ahead[block])])


class TokenFile:
    """Reads a packed file. Positions count ids from the start of the file."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token file")
        self.size, planes, documents = struct.unpack_from("<qqq", data, 4)
        self.lengths = np.frombuffer(data, dtype="<i8", count=documents, offset=28)
        self.keys = np.frombuffer(data, dtype="<i8", count=documents, offset=28 + 8 * documents)
        at, self.planes = 28 + 16 * documents, []
        for _ in range(planes):
            zeros, length = struct.unpack_from("<qq", data, at)
            packed = zstandard.ZstdDecompressor().decompress(data[at + 16 : at + 16 + length])
            self.planes.append(_Plane(packed, self.size, zeros))
            at += 16 + length

    def ids(self) -> np.ndarray:
        """The whole sequence (uint32), restored from the lowest plane upwards."""
        level = np.zeros(self.size, dtype=np.uint32 if len(self.planes) > 16 else np.uint16)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = plane.bits
            above = np.empty_like(level)
            above[~ones] = level[: plane.zeros]
            above[ones] = level[plane.zeros :] | level.dtype.type(1 << bit)
            level = above
        return level.astype(np.uint32)

    def token(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for plane in self.planes:
            bit = plane.bit(i)
            value = value << 1 | bit
            i = plane.rank(bit, i) + (plane.zeros if bit else 0)
        return value

    def _descend(self, token: int, start: int, end: int) -> tuple[int, int]:
        for depth, plane in enumerate(self.planes):
            bit = token >> (len(self.planes) - 1 - depth) & 1
            shift = plane.zeros if bit else 0
            start, end = plane.rank(bit, start) + shift, plane.rank(bit, end) + shift
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``token`` in positions ``start`` to ``end`` (exclusive)."""
        if token >> len(self.planes):
            return 0
        first, last = self._descend(token, start, self.size if end is None else end)
        return last - first

    def find(self, token: int, n: int = 0) -> int:
        """Position of the ``n``-th occurrence (from 0) of ``token``; -1 if there are fewer."""
        if not 0 <= n < self.count(token):
            return -1
        i = self._descend(token, 0, 0)[0] + n
        for depth, plane in enumerate(reversed(self.planes)):
            bit = token >> depth & 1
            i = plane.select(bit, i - plane.zeros if bit else i)
        return i
