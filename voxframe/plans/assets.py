"""Recordings, widgets, names and model settings over a folder of platform tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.operators import assets as A
from voxframe.operators.contacts import data_lines
from voxframe.sources import load_tables

DEFAULT_NOW = _dt.datetime(2026, 3, 15, 0, 0, 0)


def trim_silence(spark: SparkSession, path: str) -> DataFrame:
    clips = load_tables(spark, path).recordings
    return A.trim_silence(clips).select("organization_id", "recording_id", "sample_rate", "samples")


def dedupe_recordings(spark: SparkSession, path: str) -> DataFrame:
    return A.dedupe_recordings(load_tables(spark, path).recordings)


def widget_usage(spark: SparkSession, path: str, now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    return A.widget_usage(load_tables(spark, path).embed_tokens, now)


def name_stats(spark: SparkSession, path: str) -> DataFrame:
    return A.name_stats(load_tables(spark, path).name_counts)


def add_salutations(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the contact files with its first name and salutation."""
    t = load_tables(spark, path)
    at = F.array_position("headers", F.lit("first_name")).cast("int")
    contacts = data_lines(t.contact_rows).select("file_key", "line_no", F.when(at > 0, F.get("cells", at - 1)).alias("first_name"))
    return A.add_salutations(contacts, A.name_stats(t.name_counts))


def effective_models(spark: SparkSession, path: str) -> DataFrame:
    return A.effective_models(load_tables(spark, path).model_settings)
