"""Words of many texts as 64-bit hashes, computed on whole Arrow buffers.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D).
Hashing works on the text buffer itself, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_SPAN = 1 << 16  # bytes hashed at once; keeps the working memory in the processor cache


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _SPAN)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _SPAN)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset of each text (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of every word in a text buffer; a text's end also ends its last word."""
    inside = ~_SPACE[data]
    if not inside.any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    table = _BYTE_LOWER if lower else _BYTE
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(stops, low + _SPAN, side="right")))
        if stops[upto - 1] - low > _SPAN:  # one word longer than the span: fold its pieces
            value = 0
            for piece in range(int(low), int(stops[at]), _SPAN):
                part = data[piece : min(piece + _SPAN, int(stops[at]))]
                value = (value * 31 + int((table[part] * _UP[: len(part)]).sum(dtype=np.uint64))) % (1 << 64)
            out[at] = value
        else:
            part = table[data[low : stops[upto - 1]]] * _UP[: stops[upto - 1] - low]
            sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(part, dtype=np.uint64)))
            a, b = starts[at:upto] - low, stops[at:upto] - low
            out[at:upto] = (sums[b] - sums[a]) * _DOWN[a]
        at = upto
    return mix(out)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin among them (one more offset than texts).

    ``lower`` treats A-Z as a-z.
    """
    data, offsets = text_buffer(texts)
    starts, stops = word_spans(data, offsets)
    return hash_spans(data, starts, stops, lower), np.searchsorted(starts, offsets)


def byte_slices(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes, one row at least."""
    if not batch.num_rows:
        return
    offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))[1]
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto
