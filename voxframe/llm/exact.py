"""Exact de-duplication of documents through keyed streaming state.

Every document's digest goes through a stateful stream without expiry.  The
disk-backed state holds, for each digest, the identifier and the place (file
and row) of the document that stays, and how many share the digest.  Documents
that hit a digest already held are then compared with the text at that place,
byte by byte, so equal digests of different texts never merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.session import checkpoint_path

_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Each partition's store is small: it shouldn't reserve megabytes of disk for logs to come.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalized(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _place() -> Column:
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def digest_state(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """Run the digests that are new in ``folder`` into the state below ``checkpoint``; return the whole state.

    Called again with the same checkpoint after more files have come, it reads
    only those.
    """
    schema = spark.read.parquet(folder).schema
    before = {k: spark.conf.get(k, None) for k in _STATE_CONF}
    for k, v in _STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        counted = (
            spark.readStream.schema(schema).parquet(folder)
            .groupBy("digest")
            .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "place")).alias("keeper"),
                 F.count(F.lit(1)).alias("copies"))
        )
        query = (counted.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    keeper, copies = (f"value.`{name}`" for name in state.schema["value"].dataType.names)
    return state.select(
        F.col("key.digest").alias("digest"), F.col(f"{keeper}.id").alias("keep_id"),
        F.col(f"{keeper}.place").alias("keep_place"), F.col(copies).alias("copies"),
    )


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    ``docs`` must be read from files, since the state points at files and rows.
    Texts are equal when identical after each run of ASCII white space becomes
    one space; null counts as empty.  Of equal texts the row with the smallest
    id stays (null ids last, then the first by file and row), also when rows
    repeat an id.  Other columns are ignored.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = checkpoint_path(spark, "exact-duplicates")
    rows = docs.select(F.col(id_column).alias("id"), _place().alias("place"),
                       normalized(F.col(text_column)).alias("text"))
    keyed = rows.withColumn("digest", digest(F.col("text")))
    keyed.select("digest", "id", "place").write.parquet(f"{folder}/digests")
    digest_state(spark, f"{folder}/digests", f"{folder}/state").write.parquet(f"{folder}/held")
    state = spark.read.parquet(f"{folder}/held")

    compared = keyed.join(_with_kept_text(state, rows), "digest").select(
        "id", "place", "digest", "keep_id", "keep_place", "copies",
        F.when(F.col("text") != F.col("keep_text"), F.col("text")).alias("other_text"),
    )
    compared.write.parquet(f"{folder}/compared")
    return _resolved(spark.read.parquet(f"{folder}/compared"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs``, read from files, with one row of each text and all their columns."""
    dropped = exact_duplicates(docs, id_column, text_column).where("not kept").select(F.col("place").alias("_place"))
    return docs.withColumn("_place", _place()).join(dropped, "_place", "left_anti").drop("_place")


def _with_kept_text(state: DataFrame, rows: DataFrame) -> DataFrame:
    """The state with the text at its place, for digests that more than one document has."""
    shared = state.where("copies > 1")
    texts = rows.select(F.col("place").alias("keep_place"), F.col("text").alias("keep_text"))
    return shared.join(texts, "keep_place").select("digest", "keep_id", "keep_place", "copies", "keep_text").unionByName(
        state.where("copies = 1").withColumn("keep_text", F.lit(None).cast("string"))
    )


def _resolved(compared: DataFrame) -> DataFrame:
    """Documents whose text differs from the kept one of their digest are grouped by the text itself."""
    clashing = compared.where("other_text is not null").select("digest").distinct()
    groups = (
        compared.join(clashing, "digest", "left_semi")
        .groupBy("digest", "other_text")
        .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "place")).alias("first"),
             F.count(F.lit(1)).alias("size"))
        .select(F.col("digest").alias("d"), F.col("other_text").alias("t"), "first", "size")
    )
    keep_place = F.coalesce(F.col("first.place"), F.col("keep_place"))
    return compared.join(
        groups, (F.col("digest") == F.col("d")) & F.col("other_text").eqNullSafe(F.col("t")), "left",
    ).select(
        "id",
        F.when(F.col("first").isNotNull(), F.col("first.id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", "copies").alias("group_size"),
        (F.col("place") == keep_place).alias("kept"),
        "digest", "place",
    )
