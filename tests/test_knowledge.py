"""Vector search: the approximate search against the exact one, and small hand-made cases."""

from __future__ import annotations

import datetime as dt

from voxframe.operators import knowledge as KB
from voxframe.plans import knowledge as plans


def test_ivf_recall_against_exact(spark, sf_dir):
    exact = plans.similar_chunks(spark, sf_dir).select("query_id", "chunk_id", "similarity").collect()
    approx = plans.similar_chunks_ivf(spark, sf_dir).select("query_id", "chunk_id", "similarity").collect()
    truth: dict[int, set[int]] = {}
    for r in exact:
        truth.setdefault(r.query_id, set()).add(r.chunk_id)
    true_sim = {(r.query_id, r.chunk_id): r.similarity for r in exact}
    got: dict[int, set[int]] = {}
    for r in approx:
        got.setdefault(r.query_id, set()).add(r.chunk_id)
        if (r.query_id, r.chunk_id) in true_sim:
            assert abs(true_sim[(r.query_id, r.chunk_id)] - r.similarity) < 1e-6
    assert all(len(v) <= 5 for v in got.values())
    recall = sum(len(truth[q] & got.get(q, set())) / len(truth[q]) for q in truth) / len(truth)
    assert recall >= 0.9, recall


def _docs(spark):
    ts = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [
            (1, "u1", 7, "a.md", 10, "h", "chunked", None, "completed", True, ts),
            (2, "u2", 7, "b.md", 10, "h2", "chunked", None, "completed", True, ts),
            (3, "u3", 7, "c.md", 10, "h3", "chunked", None, "completed", False, ts),
            (4, "u4", 7, "full.txt", 10, "h4", "full_document", "whole text", "completed", True, ts),
        ],
        "id long, document_uuid string, organization_id long, filename string, file_size_bytes long, file_hash string, "
        "retrieval_mode string, full_text string, processing_status string, is_active boolean, created_at timestamp",
    )


def _chunks(spark):
    return spark.createDataFrame(
        [
            (10, 1, 7, 0, "x", None, "m", [1.0, 0.0], 1),
            (11, 1, 7, 1, "y", "ctx y", "m", [0.0, 1.0], 1),
            (12, 2, 7, 0, "z", None, "m", [0.7, 0.7], 1),
            (13, 3, 7, 0, "inactive", None, "m", [1.0, 0.0], 1),
            (14, 2, 7, 1, "zero", None, "m", [0.0, 0.0], 1),
            (15, 2, 7, 2, "other model", None, "m2", [1.0, 0.0], 1),
        ],
        "id long, document_id long, organization_id long, chunk_index int, chunk_text string, "
        "contextualized_text string, embedding_model string, embedding array<float>, token_count int",
    )


def _queries(spark, uuids=None):
    return spark.createDataFrame(
        [(100, 7, None, "q", "m", [1.0, 0.1], uuids, dt.datetime(2026, 1, 2))],
        "query_id long, organization_id long, run_id long, query_text string, embedding_model string, "
        "embedding array<float>, document_uuids array<string>, asked_at timestamp",
    )


def test_exact_search_skips_inactive_zero_and_other_models(spark):
    rows = KB.similar_chunks(_queries(spark), _chunks(spark), _docs(spark), k=5).orderBy("rank").collect()
    assert [r.chunk_id for r in rows] == [10, 12, 11]
    assert abs(rows[0].similarity - 1.0 / (1.01 ** 0.5)) < 1e-6


def test_answers_put_full_documents_first(spark):
    ans = KB.answer_kb_queries(_queries(spark, ["u4", "u2"]), _chunks(spark), _docs(spark)).orderBy("rank").collect()
    assert [(r.rank, r.document_id, r.chunk_id) for r in ans] == [(1, 4, None), (2, 2, 12)]
    assert ans[0].text == "whole text" and ans[0].similarity == 1.0


def test_answers_search_only_documents_not_given_in_full(spark):
    """Made-up case: the full document also has chunks, the best match among them."""
    chunks = _chunks(spark).union(spark.createDataFrame([(16, 4, 7, 0, "part of the whole", None, "m", [1.0, 0.1], 1)], _chunks(spark).schema))
    ans = KB.answer_kb_queries(_queries(spark, ["u4", "u2"]), chunks, _docs(spark)).orderBy("rank").collect()
    assert [(r.document_id, r.chunk_id) for r in ans] == [(4, None), (2, 12)]
    every = KB.answer_kb_queries(_queries(spark), chunks, _docs(spark)).orderBy("rank").collect()
    assert every[0].chunk_id == 16


def test_a_stored_index_serves_searches(spark, sf_dir, tmp_path):
    """Every candidate is in the index once, and probing all lists is the exact search."""
    from voxframe.sources import load_tables

    t = load_tables(spark, sf_dir)
    plans.write_chunk_index(spark, sf_dir, str(tmp_path / "index"), lists=30)
    held = [r.chunk_id for r in spark.read.parquet(str(tmp_path / "index" / "chunks")).select("chunk_id").collect()]
    assert sorted(held) == sorted(r.chunk_id for r in KB.candidate_chunks(t.kb_chunks, t.kb_documents).collect())
    found = KB.similar_chunks_ivf(t.kb_queries, t.kb_chunks, t.kb_documents, probes=1000, index=str(tmp_path / "index"))
    exact = KB.similar_chunks(t.kb_queries, t.kb_chunks, t.kb_documents)
    assert sorted(r[:3] for r in map(tuple, found.collect())) == sorted(r[:3] for r in map(tuple, exact.collect()))


def test_global_positions_match_a_single_sort(spark):
    from pyspark.sql import functions as F

    from voxframe.functions.ordering import global_positions

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g")).repartition(7)
    got = {r.k: r.position for r in global_positions(df, [F.col("g").desc(), F.col("k")]).collect()}
    rows = sorted(df.collect(), key=lambda r: (-r.g, r.k))
    assert [got[r.k] for r in rows] == list(range(1, 5001))


def test_block_count_does_not_change_the_answer(spark, sf_dir):
    from voxframe.sources import load_tables

    t = load_tables(spark, sf_dir)
    one = sorted(map(tuple, KB.similar_chunks(t.kb_queries, t.kb_chunks, t.kb_documents).collect()))
    many = sorted(map(tuple, KB.similar_chunks(t.kb_queries, t.kb_chunks, t.kb_documents, block_rows=3, query_rows=2).collect()))
    # Same pairs and ranks; similarities may differ in the last bits, since the
    # matrix product sums in an order that depends on the block's shape.
    assert [r[:4] for r in one] == [r[:4] for r in many] and one
    assert all(abs(a[4] - b[4]) < 1e-12 for a, b in zip(one, many))
