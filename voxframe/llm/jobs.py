"""The training-data jobs over a folder of tables, one function of ``(spark, path)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.llm import bpe, exact, languages, nearduplicates, neighbours, ngrams, packing, secrets, toxicity, urls

URL_RULES = [
    urls.Rule("block", "net/"), urls.Rule("allow", "example.net/en/"),
    urls.Rule("block", "example.com/de/"), urls.Rule("allow", "org/fr/"),
]


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the document that stays of those with its text."""
    found = exact.exact_duplicates(_table(spark, path, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def judge_urls(spark: SparkSession, path: str) -> DataFrame:
    """Every page allowed or blocked: by the host and path rules, else blocked if its URL was fetched before."""
    pages = _table(spark, path, "pages")
    found = urls.judge_urls(pages, URL_RULES, urls.fetched_repeatedly(pages))
    return found.withColumnRenamed("id", "page_id")


def find_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the places of the credentials in its text."""
    docs = _table(spark, path, "documents")
    found = secrets.find_secrets(docs.select("doc_id", "text"), secrets.learn_formats(docs))
    base = F.filter("spans", lambda s: s["kind"] != secrets.INFERRED)
    counts = [F.size(secrets.of_kind(F.col("spans"), k)).cast("long").alias(f"n_{k}") for k in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.joined(base), 256).alias("base_sha256"),
                        secrets.joined(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Every document's toxicity, by a network that learns from three quarters of the labelled documents."""
    docs, labels = _table(spark, path, "documents"), _table(spark, path, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def encode_documents(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Every text encoded with the byte-level vocabulary and decoded again, as digests.

    ``tokenizers`` is the folder of tokenizer files, by default ``$TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, path, "documents").select("doc_id", "text")
    found = bpe.decode(bpe.encode(docs, file), file)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """All documents cut and packed into sequences of at most 2,048 tokens, one row per piece."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, path, "documents"), file).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the class of its near copies and the number of documents it is linked to."""
    return nearduplicates.near_duplicates(_table(spark, path, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "links", "kept")


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Every document's log10 probability, by a model of four fifths of the documents."""
    docs = _table(spark, path, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = ngrams.train(docs.where(~held_out))
    return ngrams.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, path, "embeddings")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))
    return found.withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Every document's language, by a model of three quarters of the documents."""
    docs = _table(spark, path, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.fit(docs.where(~held_out))
    return languages.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
