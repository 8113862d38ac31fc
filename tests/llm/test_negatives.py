"""Hard negatives against all inner products; all rows are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxframe.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label string, rank int, grade int"  # the last two clash with results' names


def brute(rows: list[tuple], anchors: list[int], band: tuple[int, int]) -> list[tuple]:
    whole = [(i, label, [max(-(1 << 22), min(1 << 22, math.floor(256 * x))) for x in v]) for i, v, label in rows]
    out = []
    for a, label, vector in whole:
        if a not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, own, v in whole if i != a and len(v) == len(vector))
        for p, i, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and -band[0] * p <= -100 * s[0] <= -band[1] * p]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("block,group", [(8192, 16384), (40, 3)])
def test_against_all_products(spark, block, group, monkeypatch):
    """Vectors of one direction each, so that ranges prune; lengths from tiny to huge; ties; a common label."""
    r = np.random.default_rng(3)
    centres = np.eye(6) * 4
    rows = []
    for i in range(420):
        vector = (centres[i % 6] + r.normal(size=6)) * r.choice([0.01, 1, 1, 3, 1e4])
        rows.append((i, vector.round(2).tolist(), "common" if i % 3 else "rare" + str(i % 2)))
    rows += [(1000 + i, rows[7][1], rows[7 + i % 2][2]) for i in range(12)]
    monkeypatch.setattr(negatives, "_BUCKET", 16)
    table = spark.createDataFrame([(*row, 1, 1) for row in rows], SCHEMA)
    found = negatives.mine(table, F.col("vec_id") % 20 == 7, block=block, group=group, band=(30, 90))
    assert sorted(map(tuple, found.collect())) == brute(rows, [i for i, *_ in rows if i % 20 == 7], (30, 90))


def test_feasible_ranges_lose_nothing():
    r = np.random.default_rng(5)
    vectors = r.normal(size=(500, 5)) + np.repeat(np.eye(5) * 6, 100, axis=0)
    lengths = np.linalg.norm(vectors, axis=1)
    bucket = negatives.Bucket(np.arange(500), np.zeros(500), vectors, np.maximum(lengths, 1))
    sizes = []
    for query in vectors[::9]:
        unit = query / np.linalg.norm(query)
        near = np.flatnonzero(bucket.unit @ unit >= 0.9)
        rows = np.arange(500)[bucket.feasible(unit, np.argsort(-np.abs(unit))[:3], 0.9)]
        assert set(near) <= set(rows)
        sizes.append(len(rows))
    assert np.mean(sizes) < 250


def test_odd_rows(spark):
    """Nulls, zeros, repeated rows and ids, other sizes, anchors without positives, an empty table."""
    rows = [(1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (2, [9.0, 9.0], "b"), (3, [0.5, 0.1], "b"), (4, [0.5, 0.9], "b"),
            (5, [0.0, 0.0], "b"), (6, None, "b"), (7, [None, 1.0], "b"), (8, [math.nan, 1.0], "b"), (9, [0.5, 0.5], None), (None, [0.5, 0.5], "b"),
            (10, [0.5], "b"), (11, [math.inf, 0.5], "b"), (12, [1.0, 1.0], "alone")]
    table = spark.createDataFrame([(*row, 1, 1) for row in rows], SCHEMA)
    found = negatives.mine(table, F.col("vec_id").isin(1, 12)).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 65536, 32768), (1, 2, 2, 4, 65536, 32768)]
    assert negatives.mine(table.limit(0), F.col("vec_id") == 1).count() == 0
