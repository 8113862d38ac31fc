"""Merge-on-read tables written from ``foreachBatch``.

Each micro-batch writes only the rows it changed into ``<table>/batch_id=N``
(overwriting that folder, so a replayed batch is exactly-once).  Readers take
the latest row per key across batches.  Writes cost what the batch changed;
reads are one aggregate, and compaction is an ordinary rewrite of
``read_current`` when the log grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_log(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    try:
        log = spark.read.parquet(table)
    except AnalysisException:
        return None
    return log if before is None else log.where(F.col("batch_id") < before)


def read_current(spark: SparkSession, table: str, key: str) -> DataFrame | None:
    """Latest row per ``key`` over all batches."""
    log = read_log(spark, table)
    if log is None:
        return None
    cols = [c for c in log.columns if c not in (key, "batch_id")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])
