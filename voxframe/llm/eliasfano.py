"""Elias-Fano sequences: sorted integers in about two bits each plus their low bits, searched in place.

A sequence keeps the low bits of its values side by side and their high bits
as gaps between the ones of a bit vector.  All operations take arrays of
queries.  Files hold named arrays and are memory-mapped where the folder is
mounted, so the processes of a machine share one copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs

_U = np.uint64
_SELECT = np.zeros((256, 8), dtype=np.uint8)  # place of the n-th one in each byte
for _byte in range(256):
    _ones = [i for i in range(8) if _byte >> i & 1]
    _SELECT[_byte, : len(_ones)] = _ones


def _byte_counts(x: np.ndarray) -> np.ndarray:
    """In byte i: the number of ones in bytes 0 to i."""
    x = x - ((x >> _U(1)) & _U(0x5555555555555555))
    x = (x & _U(0x3333333333333333)) + ((x >> _U(2)) & _U(0x3333333333333333))
    return ((x + (x >> _U(4))) & _U(0x0F0F0F0F0F0F0F0F)) * _U(0x0101010101010101)


class EliasFano:
    """A non-decreasing sequence of integers."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.size, self.low_bits, self._low, self._high, self._ones = size, low_bits, low, high, ones
        self._zeros = np.arange(len(ones), dtype=np.int64) * 64 - ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(1, n)).bit_length() - 1)
        low = np.zeros(n * bits // 64 + 2, dtype=np.uint64)
        if bits:
            part, at = values & _U((1 << bits) - 1), np.arange(n, dtype=np.uint64) * _U(bits)
            word, shift = (at >> _U(6)).astype(np.int64), at & _U(63)
            np.bitwise_or.at(low, word, part << shift)
            over = np.flatnonzero(shift + _U(bits) > _U(64))
            np.bitwise_or.at(low, word[over] + 1, part[over] >> (_U(64) - shift[over]))
        places = (values >> _U(bits)).astype(np.int64) + np.arange(n)
        flags = np.zeros(((top >> bits) + n + 1) // 64 * 64 + 64, dtype=np.uint8)
        flags[places] = 1
        high = np.packbits(flags, bitorder="little").view(np.uint64)
        ones = np.concatenate(([0], np.cumsum(_byte_counts(high) >> _U(56))))[:-1].astype(np.uint32)
        return cls(n, bits, low, high, ones)

    def arrays(self, name: str) -> dict[str, np.ndarray]:
        return {f"{name}.size": np.array([self.size, self.low_bits]), f"{name}.low": self._low,
                f"{name}.high": self._high, f"{name}.ones": self._ones}

    @classmethod
    def from_arrays(cls, held: dict[str, np.ndarray], name: str) -> EliasFano:
        size, bits = held[f"{name}.size"].view(np.int64)
        return cls(int(size), int(bits), held[f"{name}.low"], held[f"{name}.high"], held[f"{name}.ones"])

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Place in the bit vector of the k-th one or zero."""
        before = self._ones if ones else self._zeros
        word = np.searchsorted(before, k, side="right") - 1
        x = self._high[word] if ones else ~self._high[word]
        left = (k - before[word]).astype(np.uint64)
        counts, byte = _byte_counts(x), np.zeros(len(k), dtype=np.uint64)
        for i in range(7):
            byte += ((counts >> _U(8 * i)) & _U(255)) <= left
        left -= np.where(byte > 0, (counts >> (_U(8) * (np.maximum(byte, _U(1)) - _U(1)))) & _U(255), _U(0))
        value = (x >> (_U(8) * byte)) & _U(255)
        return word * 64 + (byte * _U(8)).astype(np.int64) + _SELECT[value.astype(np.int64), left.astype(np.int64)]

    def _lows(self, at: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(at), dtype=np.uint64)
        bit = at.astype(np.uint64) * _U(self.low_bits)
        word, shift = (bit >> _U(6)).astype(np.int64), bit & _U(63)
        value = self._low[word] >> shift
        more = np.where(shift > 0, self._low[word + 1] << ((_U(64) - shift) & _U(63)), _U(0))
        return (value | more) & _U((1 << self.low_bits) - 1)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at these places."""
        at = np.asarray(at, dtype=np.int64)
        return ((self._select(at, True) - at).astype(np.uint64) << _U(self.low_bits)) | self._lows(at)

    def find(self, values: np.ndarray, first: np.ndarray | None = None, last: np.ndarray | None = None) -> np.ndarray:
        """Place of each value, searched from ``first`` up to but not at ``last``; -1 if it is not there."""
        values = np.asarray(values, dtype=np.uint64)
        if not self.size:
            return np.full(len(values), -1)
        high = (values >> _U(self.low_bits)).astype(np.int64)
        top = len(self._high) * 64 - self.size - 1  # the last zero
        inside = high < top
        bucket = np.where(inside, high, 0)
        begin = np.where(bucket > 0, self._select(np.maximum(bucket - 1, 0), False) - bucket + 1, 0)
        end = self._select(bucket, False) - bucket
        if first is not None:
            begin, end = np.maximum(begin, first), np.minimum(end, last)
        stop, wanted = end.copy(), values & _U((1 << self.low_bits) - 1)
        open_ = np.flatnonzero(inside & (begin < end))
        inside &= begin < end
        while len(open_):  # halve what is left of each range
            middle = (begin[open_] + end[open_]) >> 1
            less = self._lows(middle) < wanted[open_]
            begin[open_] = np.where(less, middle + 1, begin[open_])
            end[open_] = np.where(less, end[open_], middle)
            open_ = open_[begin[open_] < end[open_]]
        inside &= begin < stop
        at = np.where(inside, begin, 0)
        return np.where(inside & (self._lows(at) == wanted), at, -1)


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays to one file on any file system."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0])
    columns = [pa.array([np.ascontiguousarray(x).tobytes()], pa.large_binary()) for x in arrays.values()]
    schema = pa.schema([pa.field(k, pa.large_binary(), metadata={"type": x.dtype.str}) for k, x in arrays.items()])
    with system.open_output_stream(path) as sink, pa.ipc.new_file(sink, schema) as file:
        file.write_batch(pa.RecordBatch.from_arrays(columns, schema=schema))


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file: mapped if the folder is mounted, else read."""
    system, path = fs.FileSystem.from_uri(uri)
    source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
    batch = pa.ipc.open_file(source).get_batch(0)
    return {
        f.name: np.frombuffer(batch.column(i).buffers()[2], dtype=f.metadata[b"type"].decode(),
                              count=len(batch.column(i)[0].as_buffer()) // np.dtype(f.metadata[b"type"].decode()).itemsize)
        for i, f in enumerate(batch.schema)
    }
