"""Explicit schemas and a loader for the platform's Parquet tables.

Every table is read with a declared ``StructType`` so that a drifting writer
fails loudly instead of silently changing types.  JSON columns stay strings at
rest; operators parse them once into ``VARIANT`` (see ``voxframe.functions.json``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _B, _D, _I = T.LongType(), T.StringType(), T.BooleanType(), T.DoubleType(), T.IntegerType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "organizations": _schema(
        ("id", _L), ("name", _S), ("quota_type", _S), ("quota_credits", _L), ("quota_usd", _D),
        ("quota_reset_day", _I), ("quota_start_date", _TS), ("quota_enabled", _B),
        ("price_per_second_usd", _D), ("timezone", _S), ("concurrent_call_limit", _I),
        ("disposition_mapping", _S), ("created_at", _TS),
    ),
    "workflows": _schema(
        ("id", _L), ("name", _S), ("user_id", _L), ("organization_id", _L), ("folder_id", _L),
        ("status", _S), ("released_definition_id", _L), ("template_context_variables", _S),
        ("created_at", _TS),
    ),
    "definitions": _schema(
        ("id", _L), ("workflow_id", _L), ("status", _S), ("version_number", _I),
        ("is_current", _B), ("workflow_json", _S), ("created_at", _TS),
    ),
    "prices": _schema(
        ("service", _S), ("provider", _S), ("provider_rank", _I), ("model", _S),
        ("input_price", T.DecimalType(18, 12)), ("output_price", T.DecimalType(18, 12)),
        ("per_units", _L),
    ),
    "campaigns": _schema(
        ("id", _L), ("name", _S), ("organization_id", _L), ("workflow_id", _L), ("created_by", _L),
        ("source_type", _S), ("source_id", _S), ("state", _S), ("total_rows", _L),
        ("processed_rows", _L), ("failed_rows", _L), ("rate_limit_per_second", _I),
        ("max_retries", _I), ("retry_config", _S), ("orchestrator_metadata", _S),
        ("created_at", _TS), ("started_at", _TS), ("completed_at", _TS),
    ),
    "contact_rows": _schema(("file_key", _S), ("line_no", _L), ("cells", T.ArrayType(_S))),
    "queued_runs": _schema(
        ("id", _L), ("campaign_id", _L), ("source_uuid", _S), ("context_variables", _S),
        ("state", _S), ("created_at", _TS), ("processed_at", _TS), ("retry_count", _I),
        ("parent_queued_run_id", _L), ("scheduled_for", _TS), ("retry_reason", _S),
    ),
    "runs": _schema(
        ("id", _L), ("name", _S), ("workflow_id", _L), ("definition_id", _L), ("campaign_id", _L),
        ("queued_run_id", _L), ("mode", _S), ("call_type", _S), ("state", _S),
        ("is_completed", _B), ("created_at", _TS), ("public_access_token", _S),
        ("usage_info", _S), ("cost_info", _S), ("initial_context", _S),
        ("gathered_context", _S), ("annotations", _S),
    ),
    "run_logs": _schema(
        ("run_id", _L), ("log", _S), ("seq", _L), ("type", _S), ("timestamp", _S), ("turn", _I),
        ("node_id", _S), ("node_name", _S), ("payload", _S),
    ),
    "kb_documents": _schema(
        ("id", _L), ("document_uuid", _S), ("organization_id", _L), ("filename", _S),
        ("file_size_bytes", _L), ("file_hash", _S), ("retrieval_mode", _S), ("full_text", _S),
        ("processing_status", _S), ("is_active", _B), ("created_at", _TS),
    ),
    "kb_chunks": _schema(
        ("id", _L), ("document_id", _L), ("organization_id", _L), ("chunk_index", _I),
        ("chunk_text", _S), ("contextualized_text", _S), ("embedding_model", _S),
        ("embedding", T.ArrayType(T.FloatType())), ("token_count", _I),
    ),
    "kb_queries": _schema(
        ("query_id", _L), ("organization_id", _L), ("run_id", _L), ("query_text", _S),
        ("embedding_model", _S), ("embedding", T.ArrayType(T.FloatType())),
        ("document_uuids", T.ArrayType(_S)), ("asked_at", _TS),
    ),
    "model_settings": _schema(("workflow_id", _L), ("user_settings", _S), ("overrides", _S)),
    "embed_tokens": _schema(
        ("id", _L), ("workflow_id", _L), ("organization_id", _L), ("allowed_domains", T.ArrayType(_S)),
        ("is_active", _B), ("usage_limit", _L), ("usage_count", _L), ("created_at", _TS), ("expires_at", _TS),
        ("sessions", T.ArrayType(_schema(("origin", _S), ("created_at", _TS), ("expires_at", _TS)))),
    ),
    "name_counts": _schema(("file_year", _I), ("name", _S), ("label", _S), ("count", _L)),
    "recordings": _schema(
        ("organization_id", _L), ("recording_id", _S), ("transcript", _S), ("tts_provider", _S), ("tts_model", _S),
        ("tts_voice_id", _S), ("is_active", _B), ("created_at", _TS), ("sample_rate", _I),
        ("samples", T.ArrayType(_I)), ("prompts", T.ArrayType(_S)),
    ),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L),
    ),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table ``<path>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazy accessors for all tables below one folder (nothing is read until used)."""

    spark: SparkSession
    path: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.path, name)
        raise AttributeError(name)

    def register_views(self, *names: str) -> None:
        """Expose tables as temporary views for ad-hoc parameterised ``spark.sql``."""
        for name in names or SCHEMAS:
            read_table(self.spark, self.path, name).createOrReplaceTempView(name)


def load_tables(spark: SparkSession, path: str) -> Tables:
    """Tables below ``path``; use ``spark.sql(query, args={...})`` after ``register_views``.

    Every job states its dates and times in UTC, so the session time zone is
    pinned to UTC here (calendar dates of a ``TimestampType`` follow it).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, path)
