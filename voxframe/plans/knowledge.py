"""Knowledge-base jobs over a folder of platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.operators import knowledge as KB
from voxframe.operators import vectorindex
from voxframe.sources import load_tables


def ingest_kb_documents(spark: SparkSession, path: str) -> DataFrame:
    return KB.ingest_kb_documents(load_tables(spark, path).kb_documents)


def dedupe_documents(spark: SparkSession, path: str) -> DataFrame:
    return KB.dedupe_documents(load_tables(spark, path).kb_documents)


def chunk_documents(spark: SparkSession, path: str, max_tokens: int = 128) -> DataFrame:
    return KB.chunk_documents(load_tables(spark, path).documents, max_tokens)


def similar_chunks(spark: SparkSession, path: str, k: int = 5, min_similarity: float | None = None) -> DataFrame:
    t = load_tables(spark, path)
    return KB.similar_chunks(t.kb_queries, t.kb_chunks, t.kb_documents, k, min_similarity)


def similar_chunks_ivf(spark: SparkSession, path: str, k: int = 5, lists: int = 100, probes: int = 10) -> DataFrame:
    t = load_tables(spark, path)
    return KB.similar_chunks_ivf(t.kb_queries, t.kb_chunks, t.kb_documents, k, lists, probes)


def write_chunk_index(spark: SparkSession, path: str, index: str, lists: int = 100) -> None:
    """Write the list index of all searchable chunks to the new folder ``index``, for many searches."""
    t = load_tables(spark, path)
    vectorindex.write_index(KB.candidate_chunks(t.kb_chunks, t.kb_documents), index, lists)


def answer_kb_queries(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return KB.answer_kb_queries(t.kb_queries, t.kb_chunks, t.kb_documents)


def retrieval_stats(spark: SparkSession, path: str) -> DataFrame:
    return KB.retrieval_stats(answer_kb_queries(spark, path))


def list_active_documents(spark: SparkSession, path: str, organization_id: int = 1,
                          processing_status: str | None = None, retrieval_mode: str | None = None) -> DataFrame:
    return KB.list_active_documents(load_tables(spark, path).kb_documents, organization_id, processing_status, retrieval_mode)


def embed_chunks(spark: SparkSession, path: str, embed_fn=None, model: str = "hashing-64") -> DataFrame:
    t = load_tables(spark, path)
    return KB.embed_chunks(t.kb_chunks, embed_fn or KB.hashing_embedder(64), model)


def write_answers(spark: SparkSession, path: str, out: str) -> None:
    """Write the passages per query and their retrieval statistics."""
    answers = answer_kb_queries(spark, path).persist()
    answers.write.mode("overwrite").parquet(f"{out}/answers")
    KB.retrieval_stats(answers).write.mode("overwrite").parquet(f"{out}/retrieval_stats")
    answers.unpersist()


def write_document_status(spark: SparkSession, path: str, out: str) -> None:
    """Write the document status table and the chunked documents accepted for embedding."""
    t = load_tables(spark, path)
    status = KB.ingest_kb_documents(t.kb_documents).persist()
    status.write.mode("overwrite").parquet(f"{out}/status")
    accepted = t.kb_documents.join(status.where(F.col("status") == "accepted").select("id"), "id", "left_semi").where(
        F.col("retrieval_mode") == "chunked")
    accepted.write.mode("overwrite").parquet(f"{out}/to_chunk")
    status.unpersist()
