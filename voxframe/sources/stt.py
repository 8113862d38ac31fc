"""Captured speech-to-text provider sessions.

A capture file is one JSON document per clip and provider:
``{"clip": ..., "provider": ..., "keyterms": [...], "events": [{...}, ...]}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPTURE_SCHEMA = T.StructType([
    T.StructField("clip", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("keyterms", T.ArrayType(T.StringType())),
    # Each event is kept as its raw JSON text.
    T.StructField("events", T.ArrayType(T.StringType())),
])


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Capture documents under ``path`` (multi-line JSON, one document per file)."""
    return spark.read.schema(CAPTURE_SCHEMA).option("multiLine", True).json(path)


def capture_events(captures: DataFrame) -> DataFrame:
    """One row per captured provider event, with the variant id of its key terms.

    The variant is the first 8 hex digits of SHA-256 over the sorted key terms
    joined by commas (no key terms hash the empty string).
    """
    variant = F.substring(F.sha2(F.array_join(F.array_sort(F.coalesce("keyterms", F.array().cast("array<string>"))), ","), 256), 1, 8)
    e = captures.select("clip", "provider", variant.alias("variant"), F.posexplode("events").alias("event_no", "message"))
    return e.select("clip", "provider", "variant", F.col("event_no").cast("int").alias("event_no"),
                    F.get_json_object("message", "$.type").alias("event_type"), "message")
