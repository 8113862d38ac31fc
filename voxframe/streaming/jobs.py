"""Live versions of the run-log, run-state, usage and retry jobs.

Each ``start_*`` function returns a running ``StreamingQuery``; pass
``trigger={"availableNow": True}`` to drain what has landed and stop, or
``{"processingTime": "1 minute"}`` to keep running.  Checkpoints make every
job restartable without loss or double counting:

* ingest of run logs: stateful de-duplication on (run, log, seq) into the
  exactly-once file sink;
* run states: a keyed streaming aggregate (update mode) whose changed rows
  are appended per micro-batch and read back as the latest row per run;
* usage totals: runs de-duplicated by id, priced per micro-batch and added
  to the versioned totals;
* retries: run states of busy / unanswered calls planned against the static
  queue and campaigns; each batch appends only children whose parent was
  never emitted before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxframe.functions import json as J
from voxframe.functions.time import parse_iso_utc
from voxframe.operators import billing as B
from voxframe.operators import campaigns as K
from voxframe.operators.events import CALLBACKS, TERMINAL_STATUSES, typed_events
from voxframe.sources import load_tables
from voxframe.streaming import changelog
from voxframe.streaming.snapshots import read_latest, write_version
from voxframe.streaming.usage import live_call_usage

_DEFAULT_TRIGGER = {"availableNow": True}


def _start(writer, trigger):
    return writer.trigger(**(trigger or _DEFAULT_TRIGGER)).start()


def start_run_log_ingest(run_logs: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Typed, de-duplicated log entries appended to ``out`` partitioned by log."""
    events = typed_events(run_logs)
    writer = (
        events.writeStream.format("parquet").outputMode("append").partitionBy("log")
        .option("checkpointLocation", checkpoint).option("path", out)
    )
    return _start(writer, trigger)


def callback_states(run_logs: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregate of status callbacks into one state row per run."""
    cb = run_logs.where(F.col("log") == CALLBACKS).dropDuplicates(["run_id", "log", "seq"]).withColumn("p", J.parse("payload"))
    cb = cb.select("run_id", "seq", J.get("p", "$.status").alias("status"), parse_iso_utc(J.get("p", "$.timestamp")).alias("ts"))
    terminal = F.col("status").isin(*TERMINAL_STATUSES)
    g = cb.groupBy("run_id").agg(
        F.max_by("status", "seq").alias("last_status"),
        F.min_by(F.when(terminal, F.struct("status", "ts")), F.when(terminal, F.col("seq"))).alias("_t"),
        F.count(F.lit(1)).alias("callbacks"),
    )
    term = F.col("_t.status")
    tags = F.when(term.isNull() | (term == "completed"), F.array().cast("array<string>")).otherwise(
        F.array(F.lit("not_connected"), F.concat(F.lit("telephony_"), term))
    )
    return g.select("run_id", "last_status", term.alias("terminal_status"), F.col("_t.ts").alias("finished_at"),
                    "callbacks", tags.alias("tags"))


def _append_changes(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, table, batch_id)

    return write


def start_run_state_tracking(run_logs: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Carrier state per run; each micro-batch appends the runs it changed (read with ``run_states``)."""
    writer = (
        callback_states(run_logs).writeStream.outputMode("update").foreachBatch(_append_changes(table))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def run_states(spark: SparkSession, table: str) -> DataFrame | None:
    """Current state per run from the table written by ``start_run_state_tracking``."""
    return changelog.read_current(spark, table, "run_id")


def start_usage_totals(runs: DataFrame, tables_path: str, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Usage-cycle totals kept current from the run stream; a run is counted once."""
    fresh_runs = runs.dropDuplicates(["id"])

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        t = load_tables(spark, tables_path)
        inc = B.usage_cycles(batch, t.workflows, t.organizations, t.prices)
        prev = read_latest(spark, table, before=batch_id)
        both = inc if prev is None else prev.drop("version").unionByName(inc)
        totals = both.groupBy("organization_id", "period_start").agg(
            F.max("period_end").alias("period_end"), F.sum("runs").alias("runs"), F.sum("credits").alias("credits"),
            F.sum("seconds").cast("long").alias("seconds"), F.sum("usd").alias("usd"), F.sum("charge_usd").alias("charge_usd"),
        )
        write_version(totals, table, batch_id)

    writer = fresh_runs.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def start_call_usage(deltas: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Usage counters of each call, appended to ``out`` when the call ends."""
    writer = live_call_usage(deltas).writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return _start(writer, trigger)


def start_retry_planning(run_logs: DataFrame, tables_path: str, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Child attempts for busy and unanswered calls, appended to ``out`` once per parent."""

    def plan(states: DataFrame, batch_id: int) -> None:
        spark = states.sparkSession
        t = load_tables(spark, tables_path)
        due = states.where(F.col("terminal_status").isin("busy", "no-answer"))
        children = K.plan_retries(t.queued_runs, t.runs, t.run_logs, t.campaigns, states=due).where(
            F.col("retry_reason").isin("busy", "no_answer")
        )
        emitted = changelog.read_log(spark, out, before=batch_id)
        if emitted is not None:
            children = children.join(emitted.select("parent_queued_run_id"), "parent_queued_run_id", "left_anti")
        changelog.write_batch(children, out, batch_id)

    writer = callback_states(run_logs).writeStream.outputMode("update").foreachBatch(plan).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def idle_sessions(activity: DataFrame, idle: str = "1 hour", delay: str = "10 minutes") -> DataFrame:
    """Closed activity sessions per campaign: a session ends once ``idle`` passes without activity.

    ``activity`` rows are (campaign_id, ts), e.g. queue changes, run starts
    and carrier callbacks.  Rows with a null campaign are ticks that only
    advance event time; they are dropped on an aggregated flag, since a filter
    on the key would be pushed below the watermark.
    """
    s = activity.withWatermark("ts", delay).groupBy(F.session_window("ts", idle).alias("s"), "campaign_id").agg(
        F.max("ts").alias("last_activity_at"), F.max(F.col("campaign_id").isNotNull()).alias("_real"))
    return s.where("_real").select("campaign_id", "last_activity_at", F.col("s.end").alias("idle_since"))


def start_idle_campaign_detection(activity: DataFrame, tables_path: str, out: str, checkpoint: str,
                                  trigger: dict | None = None, now: Column | None = None) -> StreamingQuery:
    """Append campaigns whose activity session closed while running with nothing queued or in flight.

    Rows have the columns of ``detect_idle_campaigns``; idle seconds count up to ``now``, by
    default the time at which the session is found closed.
    """

    def check(closed: DataFrame, batch_id: int) -> None:
        t = load_tables(closed.sparkSession, tables_path)
        latest = closed.groupBy("campaign_id").agg(F.max("last_activity_at").alias("last_activity_at"))
        running = t.campaigns.where(F.col("state") == "running").select(F.col("id").alias("campaign_id"))
        busy = t.runs.where(F.col("state").isin("initialized", "running")).select("campaign_id")
        queue = t.queued_runs.join(latest, "campaign_id", "left_semi").groupBy("campaign_id").agg(
            F.count("*").alias("total"), F.count_if(F.col("state") == "processed").alias("processed"),
            F.count_if(F.col("state").isin("queued", "processing")).alias("open"))
        idle = (latest.join(running, "campaign_id", "left_semi").join(busy, "campaign_id", "left_anti").join(queue, "campaign_id", "left")
                .where(F.coalesce("open", F.lit(0)) == 0))
        seconds = F.floor((F.unix_micros(now if now is not None else F.current_timestamp()) - F.unix_micros("last_activity_at")) / 1_000_000)
        changelog.write_batch(idle.select("campaign_id", "last_activity_at", seconds.alias("idle_seconds"),
                                          *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "processed"))), out, batch_id)

    writer = idle_sessions(activity).writeStream.outputMode("append").foreachBatch(check).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)
