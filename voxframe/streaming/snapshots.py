"""Versioned snapshot tables written from ``foreachBatch``.

Plain Parquet has no MERGE, so an upserted table is kept as numbered
versions: micro-batch ``N`` writes ``<table>/version=N`` from the latest
earlier version plus its own changes.  A batch replayed after a failure
overwrites its own version, so the table is exactly-once; readers take the
highest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    try:
        versions = spark.read.parquet(table).select("version")
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col("version") < before)
    row = versions.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    v = latest_version(spark, table, before)
    return None if v is None else spark.read.parquet(f"{table}/version={v}")


def write_version(df: DataFrame, table: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/version={version}")
