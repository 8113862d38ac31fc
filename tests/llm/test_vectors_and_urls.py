"""Nearest neighbours and URL filtering against plain computations; all rows are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from voxframe.llm import jobs, neighbours, urls


def test_recall_against_brute_force(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    names, x = rows["vec_id"].to_numpy(), np.array(rows["embedding"].tolist(), dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = jobs.nearest_vectors(spark, sf_dir).toPandas()
    right = 0
    for at in np.flatnonzero(names % 50 == 0):
        scores = x @ x[at]
        scores[at] = -2
        right += len(set(names[np.lexsort((names, -scores))[:5]]) & set(got["vec_id"][got["query_id"] == names[at]]))
    assert right >= 0.9 * len(got)


def test_vectors_without_direction_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0]),
            (6, [math.inf, 1.0]), (7, [math.nan, 1.0]), (None, [1.0, 1.0]), (8, [0.0, 1.0]), (8, [0.0, 1.0]), (9, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(vectors, vectors.where("vec_id in (0, 3, 9)")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.id, round(r.score, 9)) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 8, 0.0)]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_blocks_do_not_change_exact_searches(spark, sf_dir):
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where("vec_id < 300")
    queries = vectors.where("vec_id < 40")
    found = [sorted(map(tuple, neighbours.nearest(vectors, queries, confidence=1 - 1e-12, block=b).select("query_id", "rank", "id").collect()))
             for b in (8192, 30)]
    assert found[0] == found[1]


def test_rules_and_repeated_urls(spark):
    rows = [
        (1, "http://A.Example.NET/en/x?q=1"), (2, "http://example.net/de/"), (3, "http://notexample.com/de/1"),
        (4, "http://example.com/de/1"), (5, "http://x.org/fr/"), (6, "http://net"), (7, None), (8, "no scheme/net/"),
        (9, "http://a.io/p/?utm_source=x#top"), (10, "https://a.io/p"), (11, "http://a.io/p?page=2"), (10, "https://a.io/p"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r.id: (r.host, r.path, r.rule, r.verdict)
           for r in urls.judge_urls(pages, jobs.URL_RULES, urls.fetched_repeatedly(pages)).collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/de/", "net/", "block"),
        3: ("notexample.com", "/de/1", None, "allow"), 4: ("example.com", "/de/1", "example.com/de/", "block"),
        5: ("x.org", "/fr/", "org/fr/", "allow"), 6: ("net", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("a.io", "/p/", None, "allow"), 10: ("a.io", "/p", None, "block"),
        11: ("a.io", "/p", None, "allow"),
    }
    assert urls.judge_urls(pages.limit(0), jobs.URL_RULES, urls.fetched_repeatedly(pages.limit(0))).count() == 0


def test_bloom_filter_never_misses(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("key"))
    bloom = urls.BlockedBloom.build(keys)
    assert bloom.test(keys.toPandas()["key"].to_numpy()).all()
    others = spark.range(10_000, 30_000).select(F.xxhash64("id").alias("key")).toPandas()["key"].to_numpy()
    assert bloom.test(others).mean() < 0.05
