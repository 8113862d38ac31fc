"""Packing tokenized documents into training sequences along a space-filling curve.

A document's token counts, hashed to a short vector and projected to a few
dimensions, give it a place on a Hilbert curve.  Documents are range-sorted by
that place and laid end to end, so a sequence holds neighbours.  Each range
cuts its own stream into full sequences; what is left over at its end becomes
sequences whose lengths are powers of two.  So no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voxframe.llm.bpe import share_tokenizer
from voxframe.llm.merging import batch_encoder
from voxframe.llm.words import byte_slices
from voxframe.session import checkpoint_path

_BUCKETS, _DIMENSIONS, _BITS = 256, 4, 8
_RANGE_BYTES = 1 << 26  # ids that one task lays end to end


def hilbert_key(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates below ``2**bits``."""
    x = points.astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            turned = (x[i] >> b) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> b) & 1)
    return key


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """Place on the curve of every document, from its token counts."""
    lengths = np.array([len(x) for x in ids])
    buckets = (np.concatenate(ids).astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)
    counts = np.bincount(np.repeat(np.arange(len(ids)), lengths) * _BUCKETS + buckets, minlength=len(ids) * _BUCKETS)
    vectors = np.sqrt(counts.reshape(-1, _BUCKETS) / np.maximum(1, lengths)[:, None])
    plane = np.random.default_rng(5).normal(size=(_BUCKETS, _DIMENSIONS))
    spread = vectors @ (plane - plane.mean(axis=0))
    return hilbert_key(np.clip((np.tanh(spread) + 1) * (1 << _BITS - 1), 0, (1 << _BITS) - 1))


class _Stream:
    """Lays documents end to end and cuts sequences."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.open: list[tuple] = []
        self.fill = 0
        self.out: list[tuple] = []

    def add(self, name: int, ids: np.ndarray) -> None:
        at = 0
        while at < len(ids):
            take = min(self.size - self.fill, len(ids) - at)
            self.open.append((name, at, ids[at : at + take], len(ids)))
            self.fill, at = self.fill + take, at + take
            if self.fill == self.size:
                self._close([self.size])

    def end(self) -> None:
        self._close([1 << b for b in range(self.fill.bit_length() - 1, -1, -1) if self.fill >> b & 1])

    def _close(self, sizes: list[int]) -> None:
        """Cut the open pieces into sequences of these sizes, which sum to what they hold."""
        pieces, self.open, self.fill = self.open[::-1], [], 0
        for size in sizes:
            offset = 0
            while offset < size:
                name, start, ids, total = pieces.pop()
                take = min(size - offset, len(ids))
                self.out.append((name, start, take, ids[:take].astype("<u4").tobytes(), total, self.sequence, offset))
                if take < len(ids):
                    pieces.append((name, start + take, ids[take:], total))
                offset += take
            self.sequence += 1


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """One row per piece: ``id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    Each document is its whole text's ids followed by ``end_id``; a null text
    is just that id.  ``ids`` holds the piece's ids as little-endian unsigned
    32-bit integers.  ``size`` is a power of two.  Rows that repeat an id are
    documents of their own.  An empty table gives no rows.
    """
    source = share_tokenizer(docs, tokenizer)
    most = max(Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True).values())
    width = "<u2" if max(most, end_id) < 1 << 16 else "<u4"  # ids travel as 16 bits where the vocabulary allows it

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = batch_encoder(source.value)
        end = np.array([end_id], dtype=width)
        for batch in batches:
            for part in byte_slices(batch, "text", 1 << 18):
                found = own.encode(part.column(1)).to_pylist()
                ids = [np.concatenate((np.frombuffer(x, dtype="<u4").astype(width), end)) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(curve_keys(ids)), pa.array([x.nbytes for x in ids]), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["id", "key", "size", "ids"])

    folder = checkpoint_path(docs.sparkSession, "packing")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows.mapInArrow(tokenize, "id long, key long, size long, ids binary").write.parquet(folder)
    written, spark = docs.sparkSession.read.parquet(folder), docs.sparkSession
    total = written.agg(F.sum("size")).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // _RANGE_BYTES))
    ordered = written.repartitionByRange(ranges, "key", "id").sortWithinPartitions("key", "id", "ids")
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(size, TaskContext.get().partitionId() << 40)

        def done() -> pa.RecordBatch:
            columns = list(zip(*stream.out)) or [[]] * len(names)
            stream.out = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                for name, ids in zip(part.column(0).to_pylist(), part.column(2).to_pylist()):
                    stream.add(name, np.frombuffer(ids, dtype=width))
                yield done()
        stream.end()
        yield done()

    return ordered.select("id", "key", "ids").mapInArrow(
        cut, "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
