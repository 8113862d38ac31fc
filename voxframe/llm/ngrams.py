"""An n-gram language model in a trie of Elias-Fano sequences.

The first level holds every word of the training texts, as sorted hashes with
exact counts.  Each further level holds, for every n-gram of the level before,
the words that follow it: monotone pointers say where its successors begin,
and the successors are stored relative to it, so that one search within a
short range finds a longer n-gram.  Probabilities are absolutely discounted,
interpolated down to single words, and kept in one byte each.

Levels are built by Spark in shards and lie in the shared checkpoint folder,
from where the scoring tasks map them into memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.llm.eliasfano import EliasFano, map_arrays, write_arrays
from voxframe.llm.words import byte_slices, word_hashes
from voxframe.session import checkpoint_path

END = np.uint64(0x5BD1E9955BD1E995)  # stands for the end of a text among word hashes
_FLUSH = 1 << 21  # tokens whose n-grams a task counts before it hands them on
_SHARE_STEP, _REST_STEP = 25.0, 60.0  # steps a decade in one-byte probabilities


def _pack(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted keys as gaps, byte by byte, so that compression removes the empty bytes."""
    gaps = np.diff(keys, prepend=np.uint64(0))
    return (np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8).T).tobytes(),
            np.ascontiguousarray(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of one shard, sorted, with their summed counts."""
    keys = np.concatenate([np.cumsum(_unpack(k), dtype=np.uint64) for k in table["keys"].to_pylist()])
    counts = np.concatenate([_unpack(c) for c in table["counts"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by END, and the place of each text's first token."""
    hashes, first = word_hashes(texts, lower=True)
    return np.insert(hashes, first[1:], END), first[:-1] + np.arange(len(texts))


@dataclass
class Level:
    """Where a level's shards lie, and how many n-grams come before each."""

    files: list[str]
    before: np.ndarray
    contexts: np.ndarray | None = None  # first context of each shard, and their number
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    @property
    def size(self) -> int:
        return int(self.before[-1])

    def shard(self, i: int) -> dict:
        if i not in self._open:
            held = map_arrays(self.files[i]) if self.files[i] else {}
            names = {k.partition(".")[0] for k in held if k.endswith(".size")}
            self._open[i] = {n: EliasFano.from_arrays(held, n) for n in names} | {k: v for k, v in held.items() if "." not in k}
        return self._open[i]


def _per_shard(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal values in a sorted array."""
    starts = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1]))) if len(shards) else []
    for a, b in zip(starts, [*starts[1:], len(shards)]):
        yield int(shards[a]), slice(a, b)


@dataclass
class Model:
    """The trie.  ``total``: tokens in the training texts."""

    levels: list[Level]
    shard_bits: int
    total: int

    @property
    def words(self) -> int:
        return self.levels[0].size

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id (-1 if unseen) and training count of every word."""
        wanted, back = np.unique(hashes, return_inverse=True)
        ids, counts = np.full(len(wanted), -1), np.zeros(len(wanted), dtype=np.int64)
        level = self.levels[0]
        for s, part in _per_shard((wanted >> np.uint64(64 - self.shard_bits)).astype(np.int64)):
            if level.files[s]:
                held = level.shard(s)
                at = held["hashes"].find(wanted[part] & np.uint64((1 << 64 - self.shard_bits) - 1))
                seen = at >= 0
                upto = held["counts"].get(np.concatenate((at[seen], at[seen] + 1))).astype(np.int64).reshape(2, -1)
                ids[part] = np.where(seen, at + level.before[s], -1)
                counts[np.arange(part.start, part.stop)[seen]] = upto[1] - upto[0]
        return ids[back], counts[back]

    def follow(self, n: int, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each (n-1)-gram and next word: the n-gram's id or -1, its discounted share, and the share left to shorter contexts."""
        level = self.levels[n - 1]
        found, share, rest = np.full(len(words), -1), np.zeros(len(words)), np.ones(len(words))
        use = np.flatnonzero(contexts >= 0)
        use = use[np.lexsort((words[use], contexts[use]))]
        c, w = contexts[use], words[use]
        for s, part in _per_shard(np.searchsorted(level.contexts, c, side="right") - 1):
            if not level.files[s]:
                continue
            held, own = level.shard(s), c[part] - level.contexts[s]
            one, back = np.unique(own, return_inverse=True)
            first, last = held["pointers"].get(np.concatenate((one, one + 1))).astype(np.int64).reshape(2, -1)
            base = np.where(first > 0, held["successors"].get(np.maximum(first - 1, 0)), np.uint64(0))
            first, last, base = first[back], last[back], base[back]
            at = held["successors"].find(base + np.maximum(w[part], 0).astype(np.uint64), first, last)
            at[w[part] < 0] = -1
            known = at >= 0
            found[use[part]] = np.where(known, at + level.before[s], -1)
            share[use[part]] = np.where(known, 10 ** (held["share"][np.maximum(at, 0)] / -_SHARE_STEP), 0)
            rest[use[part]] = 10 ** (held["rest"][own] / -_REST_STEP)
        return found, share, rest

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their counts alone, with half a count for each known word and for unknown ones."""
        return (counts + 0.5) / (self.total + 0.5 * (self.words + 1))

    def nodes(self, ids: np.ndarray, hashes: np.ndarray, upto: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For n from 2 to ``upto``: at each token the id of the (n-1)-gram before it, the word's id, share and rest.

        ``ids`` are those of an end and then of all tokens.
        """
        contexts, words, ends = ids[:-1], ids[1:], hashes == END
        for n in range(2, upto + 1):
            if n > len(self.levels):
                yield contexts, words, None, None
                return
            found, share, rest = self.follow(n, contexts, words)
            yield contexts, words, share, rest
            found[ends] = -1  # no n-gram runs over the end of a text
            contexts = np.concatenate(([-1], found[:-1]))

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        hashes, first = tokens(texts)
        ids, counts = self.word_ids(np.concatenate(([END], hashes)))
        counts = counts[1:]
        base = self.single(counts)
        p = base
        for _, _, share, rest in self.nodes(ids, hashes, len(self.levels)):
            p = share + rest * p
        return {"n_tokens": np.diff(first, append=len(hashes)), "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
                "base_score": np.add.reduceat(np.log10(base), first), "score": np.add.reduceat(np.log10(p), first)}


def _count(texts: DataFrame, keys_of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Counted keys of all texts, as one row for each task's turn and shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            shards, keys = keys_of(np.concatenate(held))
            order = np.argsort(shards.astype(np.uint16), kind="stable")
            shards, keys, rows = shards[order], keys[order], []
            for s, part in _per_shard(shards):
                rows.append((s, *_pack(*np.unique(keys[part], return_counts=True))))
            columns = list(zip(*rows)) or [[], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["shard", "keys", "counts"])

        for batch in batches:
            for part in byte_slices(batch, "text"):
                held.append(tokens(part.column(0))[0])
                size += len(held[-1])
                if size >= _FLUSH:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    return texts.mapInArrow(count, "shard int, keys binary, counts binary")


def train(texts: DataFrame, text_column: str = "text", order: int = 3, least: int = 1, discount: float = 0.75) -> Model:
    """Count all texts and build the trie; null texts are empty.

    ``order`` is the longest n-gram.  By default every n-gram is kept.  With a
    higher ``least``, those of two and more words that come fewer times are left
    out, and their share goes to shorter contexts.
    """
    spark, texts = texts.sparkSession, texts.select(F.col(text_column).alias("text"))
    folder = checkpoint_path(spark, "ngrams")
    bits = max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    shards = 1 << bits

    def first_level(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> np.uint64(64 - bits), hashes & np.uint64((1 << 64 - bits) - 1)

    def words(table: pa.Table) -> pa.Table:
        keys, counts = _merge(table)
        upto = np.concatenate(([0], np.cumsum(counts)))
        return _write(table, f"{folder}/1", len(keys), int(upto[-1]),
                      EliasFano.of(keys).arrays("hashes") | EliasFano.of(upto).arrays("counts"))

    level, total = _built(_count(texts, first_level).groupBy("shard").applyInArrow(words, _FILES), shards)
    model = Model([level], bits, total)
    for n in range(2, order + 1):
        model = Model([*model.levels, _next_level(texts, model, n, folder, least, discount)], bits, total)
    return model


def _next_level(texts: DataFrame, model: Model, n: int, folder: str, least: int, discount: float) -> Level:
    """The n-grams that follow those of the model's last level, sharded by what they follow."""
    shards, size = 1 << model.shard_bits, model.words
    begins = np.arange(shards + 1) * model.levels[-1].size // shards
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def keys_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = shared.value.word_ids(np.concatenate(([END], hashes)))
        *_, (before, word, _, _) = shared.value.nodes(ids, hashes, n)
        seen = before >= 0
        before, word = before[seen], word[seen]
        shard = np.searchsorted(begins, before, side="right") - 1
        return shard, ((before - begins[shard]) * size + word).astype(np.uint64)

    def successors(table: pa.Table) -> pa.Table:
        keys, counts = _merge(table)
        s = table["shard"][0].as_py()
        own = int(begins[s + 1] - begins[s])
        context, word = (keys // np.uint64(size)).astype(np.int64), (keys % np.uint64(size)).astype(np.int64)
        sums = np.bincount(context, weights=counts, minlength=own)
        keep = counts >= least
        context, word, kept = context[keep], word[keep], counts[keep]
        share = (kept - discount) / sums[context]
        rest = 1 - np.bincount(context, weights=share, minlength=own)
        pointers = np.concatenate(([0], np.cumsum(np.bincount(context, minlength=own))))
        last = np.zeros(own, dtype=np.int64)
        last[context] = word  # the largest successor of each context, as words are sorted
        base = np.cumsum(last) - last
        return _write(table, f"{folder}/{n}", len(word), int(counts.sum()), {
            **EliasFano.of(pointers).arrays("pointers"), **EliasFano.of(base[context] + word).arrays("successors"),
            "share": np.append(np.clip(np.rint(-np.log10(share) * _SHARE_STEP), 0, 255), 0).astype(np.uint8),
            "rest": np.clip(np.rint(-np.log10(np.maximum(rest, 1e-9)) * _REST_STEP), 0, 255).astype(np.uint8),
        })

    level, _ = _built(_count(texts, keys_of).groupBy("shard").applyInArrow(successors, _FILES), shards)
    level.contexts = begins
    return level


_FILES = "shard int, file string, size long, total long"


def _write(table: pa.Table, folder: str, size: int, total: int, arrays: dict[str, np.ndarray]) -> pa.Table:
    """Write a shard under a name of this attempt's own, so that a repeated task harms nothing."""
    shard = table["shard"][0].as_py()
    file = f"{folder}/{shard}-{uuid.uuid4().hex}"
    write_arrays(file, arrays)
    return pa.table({"shard": pa.array([shard], pa.int32()), "file": [file], "size": [size], "total": [total]})


def _built(files: DataFrame, shards: int) -> tuple[Level, int]:
    """Build a level; one row for each shard comes back."""
    found = {r.shard: r for r in files.collect()}
    sizes = [found[s].size if s in found else 0 for s in range(shards)]
    level = Level([found[s].file if s in found else "" for s in range(shards)], np.concatenate(([0], np.cumsum(sizes))))
    return level, sum(r.total for r in found.values())


def score(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each whole text; null texts are empty.

    The text's end counts as a token.  Scores are log10 probabilities; the base
    score uses single words only.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def scores(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(p.column(0)) for p in byte_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        names = ("n_tokens", "n_known", "base_score", "score")
        types = (np.int64, np.int64, np.float64, np.float64)
        columns = [np.concatenate([np.zeros(0, t), *(p[n] for p in parts)]).astype(t) for n, t in zip(names, types)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    scored: Column = scores(F.col(text_column))
    out = docs.withColumn("_scored", scored)
    return out.withColumns({n: F.col(f"_scored.{n}") for n in ("n_tokens", "n_known", "base_score", "score")}).drop("_scored")
