"""Model-backed review jobs over a folder of tables (deterministic stand-in model by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxframe.operators import qa
from voxframe.sources import load_tables

DEFAULT_SPEC = {"email": "the caller's e-mail address", "callback_time": "when to call back", "topic": "main topic"}


def score_call_quality(spark: SparkSession, path: str, model_fn=None) -> DataFrame:
    t = load_tables(spark, path)
    return qa.score_call_quality(t.runs, t.run_logs, model_fn or qa.stand_in_model)


def extract_variables(spark: SparkSession, path: str, model_fn=None, spec=None) -> DataFrame:
    return qa.extract_variables(load_tables(spark, path).run_logs, spec or DEFAULT_SPEC, model_fn or qa.stand_in_model)


def summarize_nodes(spark: SparkSession, path: str, model_fn=None) -> DataFrame:
    return qa.summarize_nodes(load_tables(spark, path).definitions, model_fn or qa.stand_in_model)
