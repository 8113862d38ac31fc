"""Prompt, webhook, conversation-history, JSON-repair and carrier-status jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from voxframe.operators import carriers, dialogue, prompts
from voxframe.sources import load_tables

RENDER_AT = _dt.datetime(2026, 2, 16, 10, 0, 0, tzinfo=_dt.timezone.utc)


def render_prompts(spark: SparkSession, path: str, now: _dt.datetime = RENDER_AT) -> DataFrame:
    t = load_tables(spark, path)
    return prompts.render_prompts(t.runs, t.workflows, t.definitions, now)


def build_webhook_outbox(spark: SparkSession, path: str, now: _dt.datetime = RENDER_AT) -> DataFrame:
    t = load_tables(spark, path)
    return prompts.build_webhook_outbox(t.runs, t.workflows, t.definitions, now)


def conversation_history(spark: SparkSession, path: str) -> DataFrame:
    return dialogue.conversation_history(load_tables(spark, path).run_logs)


def repair_json(spark: SparkSession, path: str) -> DataFrame:
    return dialogue.repair_json(load_tables(spark, path).run_logs)


def normalize_status_callbacks(spark: SparkSession, path: str) -> DataFrame:
    return carriers.normalize_status_callbacks(load_tables(spark, path).run_logs)
