"""Approximate nearest neighbours by cosine, through a few stable projections and kd-trees.

Vectors are scaled to unit length and projected on random Gaussian directions.
A projected squared distance is the true one times a chi-square variable.
Each block of candidates is a kd-tree over the projections.  A search visits
the tree's leaves in order of projected distance and verifies the vectors in
them on the original data.  It stops once, by the chi-square distribution, a
nearer vector would very probably have been seen already.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 16
_LEAF = 32


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value below which a chi-square variable lies with probability ``share`` (even degrees only)."""
    low, high = 0.0, 100.0 * degrees
    for _ in range(100):
        middle = (low + high) / 2
        half, term, tail = middle / 2, 1.0, 1.0
        for i in range(1, degrees // 2):
            term *= half / i
            tail += term
        low, high = (middle, high) if 1 - math.exp(-half) * tail < share else (low, middle)
    return high


class Tree:
    """A balanced kd-tree in arrays: the points in leaf order and each leaf's bounds."""

    def __init__(self, points: np.ndarray):
        groups = [np.arange(len(points))]
        while len(groups[0]) > _LEAF:
            halves = []
            for g in groups:
                own = points[g]
                axis = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
                g = g[np.argpartition(own[:, axis], len(g) // 2)]
                halves += [g[: len(g) // 2], g[len(g) // 2 :]]
            groups = halves
        self.order, self.starts = np.concatenate(groups), np.concatenate(([0], np.cumsum([len(g) for g in groups])))
        self.low = np.array([points[g].min(axis=0) for g in groups])
        self.high = np.array([points[g].max(axis=0) for g in groups])

    def leaf_distances(self, query: np.ndarray) -> np.ndarray:
        """Least squared distance from the query to anything in each leaf."""
        gap = np.maximum(0, np.maximum(self.low - query, query - self.high))
        return np.einsum("ij,ij->i", gap, gap)


def search_block(names: np.ndarray, unit: np.ndarray, query_names: np.ndarray, queries: np.ndarray, k: int,
                 confidence: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, candidate and cosine of each query's ``k`` nearest found in the block."""
    plane = np.random.default_rng(17).normal(size=(unit.shape[1], DIRECTIONS))
    tree, stop = Tree(unit @ plane), chi_square_quantile(confidence, DIRECTIONS)
    unit, names = unit[tree.order], names[tree.order]
    found = []
    for query_name, query, projected in zip(query_names, queries, queries @ plane):
        distances = tree.leaf_distances(projected)
        leaves = np.argsort(distances, kind="stable")
        best, who, at, step = np.zeros(0), np.zeros(0, dtype=np.int64), 0, 4
        while at < len(leaves):
            if len(best) == k and distances[leaves[at]] > stop * max(0.0, 2 - 2 * best[-1]):
                break
            part = np.concatenate([np.arange(tree.starts[i], tree.starts[i + 1]) for i in leaves[at : at + step]])
            part = part[names[part] != query_name]
            scores = np.concatenate((best, unit[part] @ query))
            who = np.concatenate((who, names[part]))
            keep = np.lexsort((who, -scores))[:k]
            best, who = scores[keep], who[keep]
            at, step = at + step, step * 2
        found.append((np.full(len(who), query_name), who, best))
    return tuple(np.concatenate([f[i] for f in found]) for i in range(3))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it and its components are not null, all finite, not all zero."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
            k: int = 5, confidence: float = 0.95, block: int = 8192) -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``query_id``, ``rank`` from 1, ``id`` and ``score``, its cosine.

    A query is not its own neighbour, and equal cosines go by the smaller id.
    Vectors without a direction, without an id or with another length than the
    query take no part; fewer than ``k`` candidates are all returned.  Rows
    that repeat an id with the same vector count once.  ``confidence`` is the
    chance with which the search must have seen a nearer vector before it
    stops.  Candidates and queries are dealt into blocks of about ``block``
    rows, so a task's memory doesn't grow with either.
    """
    def parts(rows: DataFrame) -> DataFrame:
        own = rows.where(F.col(id_column).isNotNull() & usable(F.col(vector_column)))
        return own.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("vector")).distinct()

    candidates, asked = parts(vectors), parts(queries)
    blocks, turns = (max(1, -(-rows.count() // block)) for rows in (candidates, asked))
    dealt = _dealt(candidates, "block", blocks, "turn", turns)
    sent = _dealt(asked, "turn", turns, "block", blocks)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        (names, unit), (query_names, query_units) = _unit(left), _unit(right)
        query, who, score = search_block(names, unit, query_names, query_units, k, confidence)
        return pa.table({"query_id": query, "id": who, "score": score})

    keys = ["size", "turn", "block"]
    found = dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
    """Each row in one of its own side's parts, once for every part of the other side."""
    return rows.select("id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                       F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def _unit(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return table["id"].to_numpy(), values / np.linalg.norm(values, axis=1, keepdims=True)
