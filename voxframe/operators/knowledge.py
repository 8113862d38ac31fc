"""Knowledge-base jobs: document gating, chunking, vector search and answers.

Vector search never materialises all (query, chunk) pairs.  Chunks and queries
that belong together -- by organization and embedding model, and for the
approximate search also by list -- are dealt into blocks.  A cogrouped pandas
step scores a block of chunks against a block of queries with matrix products
and emits only the top ``k`` per query; a final ``row_number() <= k`` merges
the winners.  Work per task is bounded by the block sizes, whatever the size of
the tenant.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxframe.functions.numbers import round_half_even
from voxframe.functions.ordering import global_positions
from voxframe.operators import vectorindex
from voxframe.session import checkpoint_path

MAX_DOCUMENT_BYTES = 5 * 1024 * 1024

# File extension -> MIME type for uploaded documents (anything else is
# application/octet-stream).
MIME_TYPES = {
    ".pdf": "application/pdf",
    ".docx": "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    ".doc": "application/msword",
    ".txt": "text/plain",
    ".json": "application/json",
    ".html": "text/html",
    ".md": "text/markdown",
}

_WS = r"(?U)[\s\x1c-\x1f]+"


def dedupe_documents(kb_documents: DataFrame) -> DataFrame:
    """Non-canonical documents of each (organization, file hash) group that has an active one."""
    canon = (
        kb_documents.where(F.col("is_active") == F.lit(True))
        .groupBy("organization_id", "file_hash")
        .agg(F.min_by(F.struct("id", "document_uuid"), F.struct("created_at", "id")).alias("c"))
    )
    return kb_documents.join(canon, ["organization_id", "file_hash"]).where(F.col("id") != F.col("c.id")).select(
        "id", "organization_id", "file_hash", F.col("c.id").alias("canonical_id"), F.col("c.document_uuid").alias("duplicate_of")
    )


def ingest_kb_documents(kb_documents: DataFrame) -> DataFrame:
    """Gate each document by size, then by duplication; record its MIME type."""
    ext = F.lower(F.regexp_extract("filename", r"(\.[^./\\]*)$", 1))
    mime = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in MIME_TYPES.items() for x in kv]), ext),
                      F.lit("application/octet-stream"))
    dup = dedupe_documents(kb_documents).select("id", "duplicate_of")
    d = kb_documents.join(dup, "id", "left")
    too_large = F.col("file_size_bytes") > MAX_DOCUMENT_BYTES
    return d.select(
        "id", "organization_id", mime.alias("mime_type"),
        F.when(too_large | F.col("duplicate_of").isNotNull(), "failed").otherwise("accepted").alias("status"),
        F.when(too_large, "too_large").when(F.col("duplicate_of").isNotNull(), "duplicate").alias("reason"),
        "duplicate_of",
    )


def chunk_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = 128) -> DataFrame:
    """Windows of at most ``max_tokens`` white-space tokens per text (whole text, every window)."""
    toks = docs.select(
        F.col(id_col).alias(id_col),
        F.filter(F.split(F.col(text_col), _WS), lambda t: t != "").alias("tokens"),
    ).where(F.size("tokens") > 0)
    n = F.size("tokens")
    # All windows of a text are built in one array expression and then
    # exploded, so the token array is never copied onto every window row.
    windows = F.transform(
        F.sequence(F.lit(0), F.floor((n - 1) / max_tokens).cast("int")),
        lambda i: F.slice("tokens", i * max_tokens + 1, max_tokens),
    )
    out = toks.select(id_col, F.posexplode(windows).alias("chunk_index", "part"))
    return out.select(
        id_col, F.col("chunk_index").cast("int").alias("chunk_index"),
        F.array_join("part", " ").alias("chunk_text"), F.size("part").cast("int").alias("token_count"),
    )


def chunk_documents(documents: DataFrame, max_tokens: int = 128) -> DataFrame:
    return chunk_texts(documents, "doc_id", "text", max_tokens)


def _unit(vec):
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return norm


def candidate_chunks(kb_chunks: DataFrame, kb_documents: DataFrame) -> DataFrame:
    """Chunks of active, completed documents with a non-zero vector."""
    docs = kb_documents.where((F.col("is_active") == F.lit(True)) & (F.col("processing_status") == "completed")).select(
        F.col("id").alias("document_id"), "document_uuid"
    )
    c = kb_chunks.join(docs, "document_id").select(
        F.col("id").alias("chunk_id"), "document_id", "document_uuid", "organization_id", "embedding_model", "embedding",
    )
    return c.where(_unit(F.col("embedding")) > 0)


_HITS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("chunk_id", T.LongType()),
    T.StructField("document_id", T.LongType()),
    T.StructField("similarity", T.DoubleType()),
    T.StructField("score6", T.DoubleType()),
])


def _block_topk(k: int):
    def best(queries: pd.DataFrame, cv: np.ndarray, cdf: pd.DataFrame) -> pd.DataFrame:
        qv = np.vstack(queries["embedding"].to_numpy()).astype(np.float64)
        sims = (qv @ cv.T) / np.outer(np.linalg.norm(qv, axis=1), np.linalg.norm(cv, axis=1))
        sims = np.where(np.isfinite(sims), sims, -np.inf)
        uuids = cdf["document_uuid"].to_numpy(dtype=object)
        for i, allowed in enumerate(queries["document_uuids"]):
            if allowed is not None:
                sims[i, ~np.isin(uuids, np.asarray(list(allowed), dtype=object))] = -np.inf
        r6, take = np.round(sims, 6), min(k, sims.shape[1])
        # Everything from the k-th best on, ties included, then by chunk id within each query.
        least = np.partition(r6, -take, axis=1)[:, -take]
        row, col = np.nonzero((r6 >= least[:, None]) & np.isfinite(r6))
        chunk_ids = cdf["chunk_id"].to_numpy(dtype=np.int64)
        order = np.lexsort((chunk_ids[col], -r6[row, col], row))
        row, col = row[order], col[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < take
        row, col = row[keep], col[keep]
        return pd.DataFrame({"query_id": queries["query_id"].to_numpy(dtype=np.int64)[row], "chunk_id": chunk_ids[col],
                             "document_id": cdf["document_id"].to_numpy(dtype=np.int64)[col],
                             "similarity": sims[row, col], "score6": r6[row, col]})

    def score(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        same = not qdf.empty and not cdf.empty and len(qdf["embedding"].iloc[0]) == len(cdf["embedding"].iloc[0])
        if not same:
            return pd.DataFrame({f.name: pd.Series(dtype="float64" if isinstance(f.dataType, T.DoubleType) else "int64")
                                 for f in _HITS.fields})
        cv = np.vstack(cdf["embedding"].to_numpy()).astype(np.float64)
        return pd.concat([best(qdf.iloc[at : at + 128], cv, cdf) for at in range(0, len(qdf), 128)])

    return score


def _merge_topk(hits: DataFrame, k: int, min_similarity: float | None) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("score6").desc(), F.col("chunk_id").asc())
    top = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    if min_similarity is not None:
        top = top.where(F.col("similarity") >= F.lit(float(min_similarity)))
    return top.select("query_id", F.col("rank").cast("int").alias("rank"), "chunk_id", "document_id", "similarity")


def grid_search(
    queries: DataFrame, chunks: DataFrame, keys: list[str], k: int, min_similarity: float | None = None,
    block_rows: int = 20_000, query_rows: int = 10_000,
) -> DataFrame:
    """Top-``k`` chunks per query among those with equal ``keys``.

    Each key's chunks are dealt into blocks of about ``block_rows`` and its queries into
    blocks of about ``query_rows``; every pair of blocks is one task's work.  So no task
    grows with a tenant or a list, on either side.
    """
    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    grid = blocks(chunks, block_rows, "_rows").join(blocks(queries, query_rows, "_columns"), keys)

    def dealt(rows: DataFrame, name: str, own: str, parts: str, other: str, others: str, columns: list[str]) -> DataFrame:
        return rows.join(grid, keys).select(*(F.col(c).alias(c) for c in [*keys, name, *columns]),
                                            F.pmod(F.xxhash64(name), F.col(parts)).cast("int").alias(own),
                                            F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other))

    c = dealt(chunks, "chunk_id", "_r", "_rows", "_c", "_columns", ["document_id", "document_uuid", "embedding"])
    q = dealt(queries, "query_id", "_c", "_columns", "_r", "_rows", ["embedding", "document_uuids"])
    by = [*keys, "_r", "_c"]
    hits = q.groupBy(*by).cogroup(c.groupBy(*by)).applyInPandas(_block_topk(k), _HITS)
    return _merge_topk(hits, k, min_similarity)


def similar_chunks(
    kb_queries: DataFrame, kb_chunks: DataFrame, kb_documents: DataFrame, k: int = 5,
    min_similarity: float | None = None, block_rows: int = 20_000, query_rows: int = 10_000,
) -> DataFrame:
    """Exact cosine top-``k`` per query within its organization and embedding model."""
    return grid_search(kb_queries.where(_unit(F.col("embedding")) > 0), candidate_chunks(kb_chunks, kb_documents),
                       ["organization_id", "embedding_model"], k, min_similarity, block_rows, query_rows)


def similar_chunks_ivf(
    kb_queries: DataFrame, kb_chunks: DataFrame, kb_documents: DataFrame, k: int = 5, lists: int = 100,
    probes: int = 10, min_similarity: float | None = None, index: str | None = None,
) -> DataFrame:
    """Approximate top-``k``: a query searches only its ``probes`` nearest lists of a stored index.

    ``index`` is a folder written by ``vectorindex.write_index``; without one, an index of the
    candidates is built for this search.  Similarities of returned chunks are exact cosines,
    and only the candidate set is approximate.
    """
    spark = kb_queries.sparkSession
    if index is None:
        index = checkpoint_path(spark, "chunk-index")
        chunks = candidate_chunks(kb_chunks, kb_documents)
        if chunks.isEmpty():
            return similar_chunks(kb_queries, kb_chunks, kb_documents, k, min_similarity)
        vectorindex.write_index(chunks, index, lists)
    probed, chunks = vectorindex.probe(spark, index, kb_queries.where(_unit(F.col("embedding")) > 0), probes)
    return grid_search(probed, chunks, ["organization_id", "embedding_model", "list"], k, min_similarity)


def answer_kb_queries(
    kb_queries: DataFrame, kb_chunks: DataFrame, kb_documents: DataFrame, k: int = 3
) -> DataFrame:
    """Context passages per query: requested full-text documents first, then the top ``k`` chunks."""
    full = (
        kb_queries.where(F.col("document_uuids").isNotNull())
        .select("query_id", "organization_id", F.explode(F.array_distinct("document_uuids")).alias("document_uuid"))
        .join(
            kb_documents.where(
                (F.col("processing_status") == "completed") & (F.col("is_active") == F.lit(True))
                & (F.col("retrieval_mode") == "full_document") & F.col("full_text").isNotNull()
            ).select("document_uuid", "organization_id", F.col("id").alias("document_id"), "filename", "full_text"),
            ["document_uuid", "organization_id"],
        )
        .select("query_id", "document_uuid", "document_id", F.lit(None).cast("long").alias("chunk_id"), "filename",
                F.col("full_text").alias("text"), F.lit(1.0).alias("similarity"), F.lit(0).alias("_grp"),
                F.col("document_id").alias("_ord"))
    )
    # Documents that a query gets in full take no part in its search for chunks.
    whole = full.groupBy("query_id").agg(F.collect_set("document_uuid").alias("_whole"))
    rest = kb_queries.join(whole, "query_id", "left").withColumn(
        "document_uuids", F.when(F.col("_whole").isNull(), F.col("document_uuids")).otherwise(F.array_except("document_uuids", "_whole")))
    hits = similar_chunks(rest, kb_chunks, kb_documents, k)
    chunk_info = kb_chunks.select(F.col("id").alias("chunk_id"), F.coalesce("contextualized_text", "chunk_text").alias("text"))
    names = kb_documents.select(F.col("id").alias("document_id"), "filename")
    chunk_rows = hits.join(chunk_info, "chunk_id").join(names, "document_id", "left").select(
        "query_id", "document_id", "chunk_id", "filename", "text", round_half_even("similarity", 4).alias("similarity"),
        F.lit(1).alias("_grp"), F.col("rank").cast("long").alias("_ord"),
    )
    rows = full.drop("document_uuid").unionByName(chunk_rows)
    w = Window.partitionBy("query_id").orderBy("_grp", "_ord")
    return rows.select(
        "query_id", F.row_number().over(w).cast("int").alias("rank"), "document_id", "chunk_id", "filename", "text", "similarity"
    )


def retrieval_stats(answers: DataFrame) -> DataFrame:
    """Per query: passages, mean / min / max similarity and the distinct source files."""
    return answers.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("hits"),
        round_half_even(F.avg("similarity"), 4).alias("mean_similarity"),
        F.min("similarity").alias("min_similarity"),
        F.max("similarity").alias("max_similarity"),
        F.array_sort(F.collect_set("filename")).alias("files"),
    )


def list_active_documents(
    kb_documents: DataFrame, organization_id: int, processing_status: str | None = None, retrieval_mode: str | None = None
) -> DataFrame:
    """An organization's active documents matching the given equalities, newest first."""
    d = kb_documents.where((F.col("organization_id") == organization_id) & (F.col("is_active") == F.lit(True)))
    if processing_status:
        d = d.where(F.col("processing_status") == processing_status)
    if retrieval_mode:
        d = d.where(F.col("retrieval_mode") == retrieval_mode)
    d = d.select("id", "document_uuid", "filename", "processing_status", "created_at")
    return global_positions(d, [F.col("created_at").desc(), F.col("id").desc()])


def hashing_embedder(dim: int = 64):
    """A deterministic bag-of-words embedder (feature hashing, unit length) usable as ``embed_fn``.

    It stands in for a hosted embedding model: same text, same vector.
    """
    import zlib

    def embed(texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            v = np.zeros(dim, dtype=np.float64)
            for tok in (t or "").lower().split():
                h = zlib.crc32(tok.encode("utf-8"))
                v[h % dim] += 1.0 if (h >> 16) & 1 else -1.0
            n = np.linalg.norm(v)
            out.append((v / n if n > 0 else v).astype(np.float32).tolist())
        return out

    return embed


def embed_chunks(kb_chunks: DataFrame, embed_fn, model: str, batch_size: int = 256) -> DataFrame:
    """Embed each chunk's contextualised text (else its text) in Arrow batches with ``embed_fn``.

    ``embed_fn(list[str]) -> list[list[float]]`` is called once per batch of
    at most ``batch_size`` texts inside the executors.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.ArrayType(T.FloatType()))
    def run(texts: pd.Series) -> pd.Series:
        vals = texts.tolist()
        out: list = []
        for i in range(0, len(vals), batch_size):
            out.extend(embed_fn(vals[i:i + batch_size]))
        return pd.Series(out)

    text = F.coalesce("contextualized_text", "chunk_text")
    e = kb_chunks.select(F.col("id").alias("chunk_id"), "document_id", "organization_id", run(text).alias("embedding"))
    return e.select("chunk_id", "document_id", "organization_id", F.lit(model).alias("embedding_model"),
                    F.size("embedding").alias("dimension"), "embedding")
