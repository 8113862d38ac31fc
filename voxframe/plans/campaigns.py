"""Campaign jobs over a folder of platform tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.operators import campaigns as K
from voxframe.sources import load_tables
from voxframe.sources.files import without_written

# Default instants: the middle of the recorded period for queue snapshots and
# a time after it for idle detection.
SNAPSHOT_AT = _dt.datetime(2026, 2, 16, 10, 0, 0)
AFTER_PERIOD = _dt.datetime(2026, 4, 15, 0, 0, 0)


def calling_window(spark: SparkSession, path: str, ts: _dt.datetime = SNAPSHOT_AT) -> DataFrame:
    return K.calling_window(load_tables(spark, path).campaigns, ts)


def build_call_list(spark: SparkSession, path: str, now: _dt.datetime = SNAPSHOT_AT, n: int = 10, seed: int = 0) -> DataFrame:
    t = load_tables(spark, path)
    return K.build_call_list(t.queued_runs, t.campaigns, now, n, seed)


def queue_stats(spark: SparkSession, path: str, now: _dt.datetime = SNAPSHOT_AT) -> DataFrame:
    t = load_tables(spark, path)
    return K.queue_stats(t.queued_runs, t.campaigns, now)


def campaign_progress(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return K.campaign_progress(t.campaigns, t.queued_runs, t.runs, t.run_logs)


def retry_roots(spark: SparkSession, path: str) -> DataFrame:
    return K.retry_roots(load_tables(spark, path).queued_runs)


def redial_candidates(spark: SparkSession, path: str, campaign_id: int = 1, reasons=K.REDIAL_REASONS) -> DataFrame:
    t = load_tables(spark, path)
    return K.redial_candidates(t.queued_runs, t.runs, campaign_id, reasons)


def plan_retries(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return K.plan_retries(t.queued_runs, t.runs, t.run_logs, t.campaigns)


def failure_rate(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return K.failure_rate(t.run_logs, t.runs, t.campaigns)


def monitor_campaign_failures(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return K.monitor_campaign_failures(t.run_logs, t.runs, t.campaigns)


def recent_failures(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return K.recent_failures(t.run_logs, t.runs)


def dial_rate_audit(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return K.dial_rate_audit(t.runs, t.campaigns)


def concurrency_audit(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return K.concurrency_audit(t.runs, t.run_logs, t.campaigns, t.organizations)


def campaign_outcomes(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return K.campaign_outcomes(t.campaigns, t.queued_runs, t.runs, t.run_logs)


def detect_idle_campaigns(spark: SparkSession, path: str, now: _dt.datetime = AFTER_PERIOD) -> DataFrame:
    t = load_tables(spark, path)
    return K.detect_idle_campaigns(t.campaigns, t.queued_runs, t.runs, t.run_logs, now)


def derive_call_tags(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return K.derive_call_tags(t.runs, t.run_logs, t.queued_runs)


def export_campaign_results(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return K.export_campaign_results(t.campaigns, t.queued_runs, t.runs, t.run_logs)


def write_campaign_results(spark: SparkSession, path: str, out: str) -> None:
    """The campaign results as CSV with a header, one folder per campaign; variables are a JSON object."""
    results = export_campaign_results(spark, path).withColumn("variables", F.to_json("variables"))
    (results.hint("rebalance", "campaign_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("escape", '"').partitionBy("campaign_id").csv(out))


def write_call_list(spark: SparkSession, path: str, out: str, now: _dt.datetime, n: int = 10, seed: int = 0) -> None:
    build_call_list(spark, path, now, n, seed).write.mode("overwrite").parquet(out)


def write_retry_plan(spark: SparkSession, path: str, queue_out: str, failures_out: str) -> None:
    """Append child attempts to the queue table and record final failures at the retry limit.

    Attempts and failures that an earlier run has written are left out.
    """
    t = load_tables(spark, path)
    plan = K.plan_retries(t.queued_runs, t.runs, t.run_logs, t.campaigns, include_final=True).persist()
    children = plan.where(~F.col("final_failure")).select(
        "campaign_id", "parent_queued_run_id", "source_uuid", "retry_count", "retry_reason", "scheduled_for",
        F.to_json("context").alias("context_variables"), F.lit("queued").alias("state"),
    )
    without_written(children, queue_out, ["campaign_id", "source_uuid", "retry_count"]).write.mode("append").parquet(queue_out)
    failures = plan.where("final_failure").select("campaign_id", "parent_queued_run_id", "retry_reason")
    without_written(failures, failures_out, ["campaign_id", "parent_queued_run_id"]).write.mode("append").parquet(failures_out)
    plan.unpersist()


def write_idle_campaigns(spark: SparkSession, path: str, out: str, now: _dt.datetime) -> None:
    """Write the campaign state table with each idle campaign marked completed."""
    t = load_tables(spark, path)
    idle = K.detect_idle_campaigns(t.campaigns, t.queued_runs, t.runs, t.run_logs, now).select(
        "campaign_id", F.lit(True).alias("_idle")
    )
    states = t.campaigns.select(F.col("id").alias("campaign_id"), "state", "completed_at").join(idle, "campaign_id", "left")
    states.select(
        "campaign_id",
        F.when(F.col("_idle"), F.lit("completed")).otherwise(F.col("state")).alias("state"),
        F.when(F.col("_idle"), F.lit(now).cast("timestamp")).otherwise(F.col("completed_at")).alias("completed_at"),
    ).write.mode("overwrite").parquet(out)
