"""Streaming jobs run to completion over a folder of platform tables.

Each function streams the folder's table through its live job with an
``availableNow`` trigger, waits for it to drain and returns the resulting
table.  Checkpoints and outputs go below the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxframe.operators import billing as B
from voxframe.operators import campaigns as K
from voxframe.session import checkpoint_path
from voxframe.sources import load_tables
from voxframe.streaming import changelog, jobs
from voxframe.streaming.snapshots import read_latest
from voxframe.streaming.sources import read_stream


def stream_run_logs(spark: SparkSession, path: str) -> DataFrame:
    root = checkpoint_path(spark, "run-log-ingest")
    q = jobs.start_run_log_ingest(read_stream(spark, path, "run_logs"), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def stream_run_states(spark: SparkSession, path: str) -> DataFrame:
    root = checkpoint_path(spark, "run-states")
    q = jobs.start_run_state_tracking(read_stream(spark, path, "run_logs"), f"{root}/states", f"{root}/checkpoint")
    q.awaitTermination()
    return jobs.run_states(spark, f"{root}/states")


def stream_usage_totals(spark: SparkSession, path: str) -> DataFrame:
    root = checkpoint_path(spark, "usage-totals")
    q = jobs.start_usage_totals(read_stream(spark, path, "runs"), path, f"{root}/totals", f"{root}/checkpoint")
    q.awaitTermination()
    totals = read_latest(spark, f"{root}/totals")
    if totals is None:
        t = load_tables(spark, path)
        return B.usage_cycles(t.runs, t.workflows, t.organizations, t.prices).limit(0)
    return totals.drop("version")


def stream_retries(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    root = checkpoint_path(spark, "retries")
    q = jobs.start_retry_planning(read_stream(spark, path, "run_logs"), path, f"{root}/children", f"{root}/checkpoint")
    q.awaitTermination()
    out = changelog.read_log(spark, f"{root}/children")
    if out is None:
        return K.plan_retries(t.queued_runs, t.runs, t.run_logs, t.campaigns).limit(0)
    return out.drop("batch_id")


def stream_call_usage(deltas: DataFrame) -> DataFrame:
    """Usage of every ended call of a stream of deltas, drained."""
    root = checkpoint_path(deltas.sparkSession, "call-usage")
    jobs.start_call_usage(deltas, f"{root}/usage", f"{root}/checkpoint").awaitTermination()
    return deltas.sparkSession.read.parquet(f"{root}/usage")
