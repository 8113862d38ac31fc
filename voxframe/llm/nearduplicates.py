"""Near-duplicate documents: a join on the Jaccard similarity of their word shingles.

Documents with equal shingle sets form a class, and one of them stands for it.
Candidates come from a forest of prefix tries over MinHash signatures: each
tree sorts the representatives by its own run of hash values, and two of them
are candidates if they share a prefix.  Prefixes start long and are shortened
until a pair at the threshold shares one with the target probability.
Candidates that hang together form groups; within a group every pair is
verified exactly, in blocks, and only link counts and a spanning forest of the
links leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.llm.words import byte_slices, mix, word_hashes
from voxframe.session import materialize

WORDS = 5
_HASHES = np.random.default_rng(11).integers(0, 1 << 31, 4096, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def prefix_length(trees: int, longest: int, similarity: float, recall: float) -> int:
    """Shorten the matched prefix from ``longest`` until the forest finds a pair at ``similarity`` with ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The distinct hashes of each text's runs of ``words`` words, sorted; a shorter text is one run."""
    hashes, first = word_hashes(texts)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        own = hashes[a:b]
        n = max(1, len(own) - words + 1)
        total = np.zeros(n, dtype=np.uint64)
        for i in range(min(words, len(own))):
            total = (total + own[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out.append(np.unique(mix(total)))
    return out


def minhashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` MinHash values of every set, one row each."""
    out = np.empty((len(sets), count), dtype=np.uint32)
    flat = np.concatenate(sets)
    low, high = (flat & np.uint64(0xFFFFFFFF)).astype(np.uint32), (flat >> np.uint64(32)).astype(np.uint32)
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    at = 0
    while at < len(sets):  # runs of sets small enough to stay in the processor cache
        upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + 16384, side="right")) - 1)
        a, b = low[bounds[at] : bounds[upto]], high[bounds[at] : bounds[upto]]
        starts = bounds[at:upto] - bounds[at]
        for i in range(count):
            mixed = (a ^ _HASHES[2 * i]) * _HASHES[2 * i + 1] + b * _HASHES[2 * i]
            out[at:upto, i] = np.minimum.reduceat(mixed ^ (mixed >> np.uint32(15)), starts)
        at = upto
    return out


def _named_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Documents by id and text, since rows may repeat an id with another text."""
    text = F.col(text_column)
    return docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def sketches(texts: DataFrame, trees: int, length: int) -> DataFrame:
    """``id``, ``text_key``, ``set`` (a digest of the shingle set) and ``prefixes`` (a hash for each tree)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                sets = shingles(part.column(2))
                signature = minhashes(sets, trees * length).astype(np.uint64).reshape(len(sets), trees, length)
                prefix = np.broadcast_to(np.arange(trees, dtype=np.uint64), (len(sets), trees))
                for i in range(length):
                    prefix = mix(prefix * np.uint64(31) + signature[:, :, i])
                digest = mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(digest.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * trees,
                                             np.ascontiguousarray(prefix).view(np.int64).ravel()),
                ], ["id", "text_key", "set", "prefixes"])

    return texts.mapInArrow(sketch, "id long, text_key long, set long, prefixes array<long>")


def components(links: DataFrame, nodes: str = "a", others: str = "b") -> DataFrame:
    """``node`` and ``root`` (the smallest node it hangs together with) of every node of ``links``."""
    edges = links.select(F.greatest(nodes, others).alias("node"), F.least(nodes, others).alias("root")).where("node > root")
    edges = materialize(edges.distinct())
    while True:
        # Every node points at its smallest neighbour; its other neighbours are passed on to that one.
        nearest = edges.groupBy("node").agg(F.min("root").alias("least"))
        moved = edges.join(nearest, "node").select(
            F.explode(F.array(
                F.struct(F.col("node").alias("x"), F.col("least").alias("y")),
                F.struct(F.greatest("root", "least").alias("x"), F.least("root", "least").alias("y")),
            )).alias("e")
        ).select(F.col("e.x").alias("node"), F.col("e.y").alias("root")).where("node > root").distinct()
        # A node whose root has a root of its own takes that one over.
        above = moved.groupBy("node").agg(F.min("root").alias("above")).select(F.col("node").alias("root"), "above")
        after = materialize(moved.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root")).distinct())
        roots = after.select(F.col("root").alias("node")).distinct()
        edges = after
        if after.groupBy("node").count().where("count > 1").isEmpty() and after.join(roots, "node", "left_semi").isEmpty():
            return edges.unionByName(roots.withColumn("root", F.col("node")))


def _links(sets: list[np.ndarray], others: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of the two blocks reach the similarity, from the exact sizes of their intersections."""
    flat = np.concatenate(sets + others)
    values, at, seen = np.unique(flat, return_inverse=True, return_counts=True)
    shared = seen > 1  # a shingle of one document alone is in no intersection
    column = np.cumsum(shared) - 1
    sizes = np.array([len(s) for s in sets + others], dtype=np.float32)
    row = np.repeat(np.arange(len(sizes)), sizes.astype(np.int64))
    keep = shared[at]
    row, at = row[keep], column[at[keep]]
    common = np.zeros((len(sets), len(others)), dtype=np.float32)
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    width = 4096  # shingles in one matrix product
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(at, (low, low + width))
        dense = np.zeros((len(sizes), width), dtype=np.float32)
        dense[row[a:b], at[a:b] - low] = 1
        common += dense[: len(sets)] @ dense[len(sets) :].T
    union = sizes[: len(sets), None] + sizes[None, len(sets) :] - common
    return common >= np.float32(similarity) * union - np.float32(1e-3)


def _forest(linked: np.ndarray, names: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few links that hold together what all of ``linked`` hold together."""
    label = np.arange(len(names) + len(others))
    n = len(names)
    while True:
        before = label.copy()
        label[:n] = np.minimum(label[:n], np.where(linked, label[None, n:], len(label)).min(axis=1))
        label[n:] = np.minimum(label[n:], np.where(linked, label[:n, None], len(label)).min(axis=0))
        if (before == label).all():
            both = np.concatenate((names, others))
            own = np.flatnonzero(label != np.arange(len(label)))
            return both[own], both[label[own]]


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8,
    trees: int = 40, longest: int = 12, recall: float = 0.999, block: int = 512,
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``class_id``, ``links``, ``kept`` and ``text_key``.

    Two documents are linked if the Jaccard similarity of their sets of five
    words in a row reaches ``similarity``.  Documents linked directly or
    through others share ``class_id``, the smallest id among them.  ``links``
    counts the other documents that this one is linked to.  ``kept`` marks the
    document that stands for its class; ``text_key`` is a hash of the text, which
    tells apart rows that repeat an id.  White space does
    not matter.  A text under five words is one shingle, and null or empty
    texts are equal to each other.  Rows with a null id take no part.
    """
    texts = _named_texts(docs, id_column, text_column)
    rows = materialize(sketches(texts, trees, prefix_length(trees, longest, similarity, recall)))
    classes = materialize(rows.groupBy("set").agg(
        F.min(F.struct("id", "text_key")).alias("first"), F.count(F.lit(1)).alias("size"), F.any_value("prefixes").alias("prefixes"),
    ).select("set", "first.*", "size", "prefixes"))
    keyed = classes.select("set", F.explode("prefixes").alias("prefix")).repartition("prefix")
    heads = keyed.groupBy("prefix").agg(F.min("set").alias("head"), F.max("set").alias("last")).where("last > head")
    found = keyed.join(heads, "prefix").where("set > head").select(F.col("set").alias("a"), F.col("head").alias("b"))
    verified = _verify(texts, classes.drop("prefixes"), components(found), similarity, block)
    joined = components(verified.where("other is not null").select(F.col("set").alias("a"), F.col("other").alias("b")))
    counts = verified.groupBy("set").agg(F.sum("links").alias("more"))
    whole = (
        classes.select("set", "id", "text_key", "size").join(joined.withColumnRenamed("node", "set"), "set", "left")
        .join(counts, "set", "left").withColumn("root", F.coalesce("root", "set"))
    )
    names = whole.groupBy("root").agg(F.min(F.struct("id", "text_key")).alias("stays"))
    links = F.col("size") - 1 + F.coalesce("more", F.lit(0))
    found = whole.join(names, "root").select("set", "stays", links.alias("links"))
    return rows.select("id", "text_key", "set").join(found, "set").select(
        "id", F.col("stays.id").alias("class_id"), "links", (F.struct("id", "text_key") == F.col("stays")).alias("kept"), "text_key")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near duplicates, and all rows with a null id."""
    dropped = near_duplicates(docs, id_column, text_column).where("not kept").select(
        F.col("id").alias("_id"), F.col("text_key").alias("_text_key")).distinct()
    own = (F.col(id_column) == F.col("_id")) & (F.xxhash64(text_column) == F.col("_text_key"))
    return docs.join(dropped, own, "left_anti")


def _verify(texts: DataFrame, classes: DataFrame, groups: DataFrame, similarity: float, block: int) -> DataFrame:
    """For every class and block pair: how many documents it is linked to, and links to join it by.

    A group's members are dealt into blocks, and each pair of blocks is a task
    of its own, so no task holds more than two blocks however large a group is.
    """
    blocks = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = groups.withColumnRenamed("node", "set").join(blocks, "root").join(classes, "set").withColumn(
        "own", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
    whole = placed.join(texts, ["id", "text_key"]).dropDuplicates(["set"])

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                held = pa.array([s.tobytes() for s in shingles(part.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), held], [*kept, "shingles"])

    kept = ["set", "size", "root", "blocks", "own"]
    rows = whole.select(*kept, "text").mapInArrow(
        sets_of, "set long, size long, root long, blocks int, own int, shingles binary")
    pairs = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "set", "size", "shingles", "root", "own", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        own = table["own"].to_numpy()
        names, size = table["set"].to_numpy(), table["size"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        if not len(left) or not len(right):
            return pa.table({name: pa.array([], pa.int64()) for name in ("set", "links", "other")})
        linked = _links([sets[k] for k in left], [sets[k] for k in right], similarity)
        if i == j:
            np.fill_diagonal(linked, False)
        a, b = _forest(linked, names[left], names[right])
        counts = [(names[left], linked @ size[right])] + ([(names[right], linked.T @ size[left])] if i != j else [])
        ids = np.concatenate([c[0] for c in counts] + [a])
        links = np.concatenate([c[1] for c in counts] + [np.zeros(len(a), dtype=np.int64)])
        others = pa.concat_arrays([pa.nulls(len(ids) - len(a), pa.int64()), pa.array(b, pa.int64())])
        return pa.table({"set": pa.array(ids, pa.int64()), "links": pa.array(links, pa.int64()), "other": others})

    return materialize(pairs.groupBy("root", "i", "j").applyInArrow(compare, "set long, links long, other long"))
