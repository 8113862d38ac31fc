"""Prompt recordings, chat widgets, first names and model settings."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxframe.functions import json as J
from voxframe.functions.numbers import round_half_even
from voxframe.functions.text import strip

SPEAKING_THRESHOLD = 20  # peak of a 16-bit sample above which a frame counts as sound
HIGH_CONFIDENCE = 0.85
MIN_SAMPLES = 100
SERVICES = ("llm", "tts", "stt", "realtime")


# ---------------------------------------------------------------- recordings


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def pcm_samples(audio: pa.Array) -> pa.Array:
    """Little-endian 16-bit mono audio as a list of samples."""
    return pa.array([None if a is None else np.frombuffer(a, "<i2", len(a) // 2).astype(np.int32) for a in audio.to_pylist()],
                    pa.list_(pa.int32()))


def read_recordings(spark: SparkSession, path: str, sample_rate: int, glob: str = "*.pcm") -> DataFrame:
    """Raw 16-bit PCM files as ``path``, ``sample_rate`` and ``samples``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select("path", F.lit(sample_rate).alias("sample_rate"), pcm_samples("content").alias("samples"))


def trim_silence(recordings: DataFrame, threshold: int = SPEAKING_THRESHOLD) -> DataFrame:
    """``recordings`` with ``samples`` cut to the 10 ms frames from the first to the last one with sound.

    A frame has sound when a sample's size exceeds ``threshold``.  Samples
    after the last whole frame go with the silence.  Silent clips, and clips
    shorter than one frame, stay as they are.
    """
    frame = F.greatest(F.lit(1), F.floor(F.col("sample_rate") / 100)).cast("int")
    whole = F.floor(F.size("samples") / frame) * frame
    loud = F.transform("samples", lambda x, i: F.when((F.abs(x) > threshold) & (i < whole), F.floor(i / frame).cast("int")))
    r = recordings.withColumn("_loud", loud)
    first, last = F.array_min("_loud"), F.array_max("_loud")
    kept = F.when(first.isNull(), F.col("samples")).otherwise(F.slice("samples", first * frame + 1, (last - first + 1) * frame))
    return r.withColumn("samples", kept).drop("_loud")


_REFERENCE = "RECORDING_ID: "
_ID = r"^([\p{L}\p{N}]+(?:[-_]+[\p{L}\p{N}]+)*)"  # ends before white space and punctuation


def dedupe_recordings(recordings: DataFrame) -> DataFrame:
    """Recordings with their ``canonical_id``; aliases are deactivated and prompts refer to canonical recordings.

    The earliest active recording of an organization, transcript, provider,
    model and voice is canonical, ties going to the smaller id; the other
    active ones are its aliases.  A null in that key never groups.  Every
    ``RECORDING_ID: <alias>`` in the organization's prompts is rewritten, and
    ``rewritten`` counts a recording's references that changed.
    """
    key = ["organization_id", "transcript", "tts_provider", "tts_model", "tts_voice_id"]
    one = recordings.dropDuplicates(["organization_id", "recording_id"])
    active = one.where("is_active")
    canonical = active.groupBy(*key).agg(F.min(F.struct("created_at", "recording_id"))["recording_id"].alias("canonical_id"))
    aliases = active.join(canonical, key).where(F.col("canonical_id") != F.col("recording_id")).select(
        "organization_id", "recording_id", "canonical_id")

    def pieces(prompt: Column) -> Column:
        return F.split(prompt, _REFERENCE)

    none = F.lit("")

    referred = F.flatten(F.transform(F.transform("prompts", lambda p: F.coalesce(p, none)), lambda p: F.transform(
        F.slice(pieces(p), 2, F.size(pieces(p))), lambda piece: F.regexp_extract(piece, _ID, 1))))
    links = one.select("organization_id", F.col("recording_id").alias("_of"), F.explode(referred).alias("recording_id"))
    changes = links.join(aliases, ["organization_id", "recording_id"]).groupBy(
        "organization_id", F.col("_of").alias("recording_id")).agg(
        F.map_from_entries(F.collect_set(F.struct("recording_id", "canonical_id"))).alias("_new"), F.count(F.lit(1)).alias("_n"))
    found = one.join(aliases, ["organization_id", "recording_id"], "left").join(
        changes, ["organization_id", "recording_id"], "left")

    def rewritten(piece: Column, at: Column) -> Column:
        name = F.regexp_extract(piece, _ID, 1)
        new = F.when(at > 0, F.element_at("_new", name))
        return F.when(new.isNull(), piece).otherwise(F.concat(new, F.substring(piece, F.length(name) + 1, F.length(piece))))

    prompts = F.when(F.col("_new").isNull(), F.col("prompts")).otherwise(
        F.transform("prompts", lambda p: F.array_join(F.transform(pieces(p), rewritten), _REFERENCE)))
    is_alias = F.col("canonical_id").isNotNull()
    return found.select(
        "organization_id", "recording_id", F.coalesce("canonical_id", "recording_id").alias("canonical_id"),
        (F.col("is_active") & ~is_alias).alias("is_active"), prompts.alias("prompts"),
        F.coalesce("_n", F.lit(0)).cast("int").alias("rewritten"))


# ---------------------------------------------------------------- widgets


def widget_usage(tokens: DataFrame, now: _dt.datetime) -> DataFrame:
    """Usage, limit and unexpired visitor sessions of each chat widget at ``now``.

    A limit that is null or 0 is no limit.  A widget is open when it is
    active, unexpired and below its limit.
    """
    at = F.lit(now).cast("timestamp")
    limit = F.when(F.col("usage_limit") != 0, F.col("usage_limit"))
    sessions = F.coalesce("sessions", F.array())
    exhausted = F.coalesce(F.col("usage_count") >= limit, F.lit(False))
    expired = F.coalesce(F.col("expires_at") <= at, F.lit(False))
    return tokens.select(
        F.col("id").alias("token_id"), "workflow_id", "organization_id", "usage_count", limit.alias("usage_limit"),
        F.size(F.filter(sessions, lambda s: s["expires_at"] > at)).cast("long").alias("active_sessions"),
        F.size(sessions).cast("long").alias("sessions"), exhausted.alias("exhausted"),
        (F.col("is_active") & ~expired & ~exhausted).alias("open"))


# ---------------------------------------------------------------- names


def name_stats(counts: DataFrame) -> DataFrame:
    """Per lower-cased name: counts by label, majority label and share, and a confidence.

    Confidence is 0 under 100 samples, else the majority share times
    ``min(1, log10(n) / 5)``, rounded to 4 places; ``high`` from 0.85.  A tie
    goes to the female label.  Lines repeated for a year are counted once.
    """
    lines = counts.dropDuplicates(["file_year", "name", "label"])
    by = lines.select(F.lower(strip("name")).alias("name"), F.upper(strip("label")).alias("label"), "count").groupBy("name").agg(
        F.sum(F.when(F.col("label") == "M", F.col("count")).otherwise(0)).alias("male"),
        F.sum(F.when(F.col("label") == "F", F.col("count")).otherwise(0)).alias("female"),
    )
    n = F.col("male") + F.col("female")
    share = F.greatest("male", "female") / F.when(n > 0, n)
    conf = F.when(n < MIN_SAMPLES, F.lit(0.0)).otherwise(round_half_even(share * F.least(F.lit(1.0), F.log10(n) / 5), 4))
    return by.select("name", "male", "female", n.alias("samples"),
                     F.when(F.col("male") > F.col("female"), "M").otherwise("F").alias("label"),
                     round_half_even(share, 4).alias("share"), conf.alias("confidence"),
                     (conf >= HIGH_CONFIDENCE).alias("high"))


def add_salutations(contacts: DataFrame, stats: DataFrame, name_col: str = "first_name") -> DataFrame:
    """``Mr.`` or ``Ms.`` from the majority label of the trimmed, lower-cased first name; else ``Dear``."""
    s = stats.select(F.col("name").alias("_name"), F.col("label").alias("_label"))
    c = contacts.withColumn("_name", F.lower(strip(name_col))).join(s, "_name", "left")
    sal = F.when(F.col("_label") == "M", "Mr.").when(F.col("_label") == "F", "Ms.").otherwise("Dear")
    return c.withColumn("salutation", sal).drop("_name", "_label")


# ---------------------------------------------------------------- model settings


def effective_models(settings: DataFrame) -> DataFrame:
    """Settings of each workflow and service, after the workflow's own settings are laid over its owner's.

    A section that names another provider, or that the owner lacks, replaces
    the owner's; without a provider it then gives no row.  Any other section
    changes only the fields it holds, also to null.  Values are text.
    """
    s = settings.select("workflow_id", J.parse("user_settings").alias("u"), J.parse("overrides").alias("o"))
    per_service = F.explode(F.array(*[
        F.struct(F.lit(name).alias("service"), J.string_map("u", f"$.{name}").alias("own"), J.string_map("o", f"$.{name}").alias("new"))
        for name in SERVICES]))
    s = s.select("workflow_id", J.get("o", "$.is_realtime", "boolean").alias("o"), J.get("u", "$.is_realtime", "boolean").alias("u"),
                 per_service.alias("s")).select("workflow_id", F.coalesce("o", "u", F.lit(False)).alias("is_realtime"), "s.*")
    provider = F.element_at("new", F.lit("provider"))
    replaced = F.col("own").isNull() | F.coalesce(provider != F.element_at("own", F.lit("provider")), F.lit(False))
    untouched = F.map_filter("own", lambda k, _: ~F.array_contains(F.map_keys("new"), k))
    merged = (F.when(F.col("new").isNull(), F.col("own"))
              .when(replaced, F.when(provider.isNotNull(), F.col("new")))
              .otherwise(F.map_concat(untouched, F.col("new"))))
    source = F.when(F.col("new").isNull(), "owner").when(replaced, "workflow").otherwise("merged")
    return s.select("workflow_id", "service", "is_realtime", merged.alias("settings"), source.alias("source")).where(
        F.col("settings").isNotNull()).select(
        "workflow_id", "service", F.element_at("settings", F.lit("provider")).alias("provider"),
        F.element_at("settings", F.lit("model")).alias("model"), "settings", "source", "is_realtime")
