"""Jobs over run logs: typed events, ordering, conversations and carrier states.

``run_logs`` holds two logs per run: ``realtime_feedback_events`` (what was
said and done during the call) and ``telephony_status_callbacks`` (the
carrier's status updates).  Entries may be delivered twice; a redelivered
copy is identical, so ``dropDuplicates`` on (run, log, seq) is exact.

Every ordered computation is a window partitioned by ``run_id``.  A run is
one call, so its log is bounded by the call's length; the partitioning never
concentrates a tenant or campaign in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxframe.functions import json as J
from voxframe.functions.time import parse_iso_utc
from voxframe.functions.numbers import round_half_even

FEEDBACK = "realtime_feedback_events"
CALLBACKS = "telephony_status_callbacks"
TERMINAL_STATUSES = ("completed", "failed", "busy", "no-answer", "canceled", "error")


def distinct_entries(run_logs: DataFrame, log: str | None = None) -> DataFrame:
    """Log entries with redelivered copies removed, hash-partitioned by run.

    Partitioning by ``run_id`` first lets the de-duplication and every later
    per-run window or aggregate share one shuffle.
    """
    df = run_logs if log is None else run_logs.where(F.col("log") == log)
    return df.repartition("run_id").dropDuplicates(["run_id", "log", "seq"])


def typed_events(run_logs: DataFrame, **more: Column) -> DataFrame:
    """One typed row per distinct log entry with the payload fields promoted, hash-partitioned by run.

    ``more`` promotes further fields, as columns over the parsed payload ``p``.  Fields are
    promoted before the shuffle, so payloads don't travel.
    """
    e = run_logs.withColumn("p", J.parse("payload"))
    event_time = F.coalesce(parse_iso_utc(J.get("p", "$.timestamp")), parse_iso_utc(F.col("timestamp")))
    return e.select(
        "run_id",
        "log",
        "seq",
        "type",
        event_time.alias("event_time"),
        "turn",
        "node_id",
        J.get("p", "$.text").alias("text"),
        J.get("p", "$.final", "boolean").alias("final"),
        J.get("p", "$.status").alias("status"),
        J.get("p", "$.call_id").alias("call_id"),
        J.get("p", "$.function_name").alias("function_name"),
        J.get("p", "$.tool_call_id").alias("tool_call_id"),
        J.get("p", "$.ttfb_seconds", "double").alias("ttfb_seconds"),
        J.get("p", "$.latency_seconds", "double").alias("latency_seconds"),
        *(column.alias(name) for name, column in more.items()),
    ).repartition("run_id").dropDuplicates(["run_id", "log", "seq"])


def sequenced_feedback(run_logs: DataFrame, **more: Column) -> DataFrame:
    """Feedback events with ``sort_time``, ``position``, stamped ``turn``/``node_id`` and payload fields."""
    ev = typed_events(run_logs.where(F.col("log") == FEEDBACK), **more).withColumnRenamed("event_time", "sort_time")
    by_seq = Window.partitionBy("run_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_time = Window.partitionBy("run_id").orderBy(F.col("sort_time").asc_nulls_last(), F.col("seq"))
    last_transition = F.last(
        F.when(F.col("type") == "rtf-node-transition", F.col("node_id")), ignorenulls=True
    ).over(by_seq)
    return ev.select(
        "*",
        F.row_number().over(by_time).alias("position"),
        F.coalesce(F.last("turn", ignorenulls=True).over(by_seq), F.lit(0)).alias("stamped_turn"),
        F.coalesce(last_transition, F.col("node_id")).alias("stamped_node"),
    )


def sequence_events(run_logs: DataFrame) -> DataFrame:
    s = sequenced_feedback(run_logs)
    return s.select(
        "run_id", "seq", "position", "sort_time", "type",
        F.col("stamped_turn").cast("int").alias("turn"), F.col("stamped_node").alias("node_id"),
    )


def _offset_text(x):
    return x.cast("string")


def conversation_lines(run_logs: DataFrame) -> DataFrame:
    """Speaker lines with seconds since the run's first event, in position order."""
    s = sequenced_feedback(run_logs)
    first = F.min("sort_time").over(Window.partitionBy("run_id"))
    s = s.withColumn("_first", first)
    kept = s.where(
        (F.col("type") == "rtf-bot-text")
        | ((F.col("type") == "rtf-user-transcription") & (F.col("final") == F.lit(True)))
        | (F.col("type") == "rtf-function-call-start")
    )
    speaker = (
        F.when(F.col("type") == "rtf-bot-text", "assistant")
        .when(F.col("type") == "rtf-user-transcription", "user")
        .otherwise("tool")
    )
    text = F.when(F.col("type") == "rtf-function-call-start", F.col("function_name")).otherwise(F.col("text"))
    micros = F.unix_micros("sort_time") - F.unix_micros("_first")
    offset = F.coalesce(round_half_even(micros / F.lit(1_000_000.0), 2), F.lit(0.0))
    return kept.select(
        "run_id", "seq", "position", F.col("stamped_node").alias("node_id"),
        speaker.alias("speaker"), text.alias("text"), offset.alias("offset_s"),
    ).withColumn(
        "line",
        F.concat(F.lit("["), _offset_text(F.col("offset_s")), F.lit("s] "), F.col("speaker"), F.lit(": "),
                 F.coalesce(F.col("text"), F.lit(""))),
    )


def conversation_text(run_logs: DataFrame) -> DataFrame:
    return conversation_lines(run_logs).select("run_id", "seq", "speaker", "text", "offset_s", "line")


def conversation_documents(run_logs: DataFrame) -> DataFrame:
    """The conversation of each run as one text, lines in position order."""
    lines = conversation_lines(run_logs)
    return lines.groupBy("run_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("position", "line"))), lambda s: s["line"]), "\n"
        ).alias("conversation")
    )


def node_dropoff(run_logs: DataFrame, runs: DataFrame) -> DataFrame:
    """How many visits to each conversation node went on to which node, or ended the call there.

    A visit is a longest stretch of a run's events, in log order, at one node;
    events without a node are left out.  ``next_node_id`` is null for a run's
    last visit.
    """
    by_seq = Window.partitionBy("run_id").orderBy("seq")
    e = sequenced_feedback(run_logs).select("run_id", "seq", F.col("stamped_node").alias("node_id")).where("node_id is not null")
    entered = e.withColumn("_before", F.lag("node_id").over(by_seq)).where(~F.col("node_id").eqNullSafe(F.col("_before")))
    steps = entered.withColumn("next_node_id", F.lead("node_id").over(by_seq))
    per_run = steps.groupBy("run_id", "node_id", "next_node_id").agg(F.count(F.lit(1)).alias("n"))
    owners = runs.select(F.col("id").alias("run_id"), "workflow_id")
    g = per_run.join(owners, "run_id").groupBy("workflow_id", "node_id", "next_node_id").agg(
        F.sum("n").alias("visits"), F.count(F.lit(1)).alias("runs"))
    share = F.col("visits") / F.sum("visits").over(Window.partitionBy("workflow_id", "node_id"))
    return g.select("workflow_id", "node_id", "next_node_id", "visits", "runs", share.alias("share"))


def split_by_node(run_logs: DataFrame) -> DataFrame:
    """Node segments per run in first-seen order; revisits merge into the first segment."""
    lines = conversation_lines(run_logs)
    run_w = Window.partitionBy("run_id")
    lines = lines.withColumn("_any_null", F.max(F.col("node_id").isNull().cast("int")).over(run_w) == 1)
    seg_key = F.when(F.col("_any_null"), F.lit(None).cast("string")).otherwise(F.col("node_id"))
    segs = lines.groupBy("run_id", seg_key.alias("node_id")).agg(
        F.min("position").alias("_first"), F.count(F.lit(1)).alias("lines")
    )
    order = Window.partitionBy("run_id").orderBy("_first")
    return segs.select(
        "run_id",
        F.row_number().over(order).cast("int").alias("segment_no"),
        "node_id",
        "lines",
        F.coalesce(
            F.sum("lines").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("long").alias("prior_lines"),
    )


def conversation_timeline(run_logs: DataFrame) -> DataFrame:
    """Chat-style items per run: merged assistant messages, user messages and tool calls.

    Consecutive bot fragments of one turn merge; only first-byte metrics may lie
    between them.  Tool items are calls' starts, and ends whose start is missing.
    A first-byte time waits for the next new assistant message or tool item; the
    latest waiting value wins and is used once.
    """
    run = Window.partitionBy("run_id").orderBy("position")
    before = run.rowsBetween(Window.unboundedPreceding, -1)
    metric = F.col("type").eqNullSafe("rtf-ttfb-metric")
    s = sequenced_feedback(run_logs).select("run_id", "position", "type", "stamped_turn", "text", "function_name", "tool_call_id", "final",
                                            F.when(metric, round_half_even(F.col("ttfb_seconds") * 1000, 0).cast("long")).alias("_ttfb"))
    started = F.min(F.when(F.col("type") == "rtf-function-call-start", F.col("position"))).over(Window.partitionBy("run_id", "tool_call_id"))
    last = F.last(F.when(~metric, F.struct("type", "stamped_turn")), ignorenulls=True).over(before)
    bot = F.col("type") == "rtf-bot-text"
    goes_on = F.coalesce((last["type"] == "rtf-bot-text") & (last["stamped_turn"] == F.col("stamped_turn")), F.lit(False))
    orphan = F.col("tool_call_id").isNull() | F.coalesce(started > F.col("position"), F.lit(True))
    kind = (F.when(bot, "assistant")
            .when((F.col("type") == "rtf-user-transcription") & F.col("final"), "user")
            .when((F.col("type") == "rtf-function-call-start") | ((F.col("type") == "rtf-function-call-end") & orphan), "tool"))
    s = s.withColumn("kind", kind).withColumn("new", F.col("kind").isNotNull() & ~(bot & goes_on))
    takes = F.col("new") & (F.col("kind") != "user")
    s = s.withColumn("item_no", F.sum(F.col("new").cast("int")).over(run)).withColumn(
        "_taken", F.coalesce(F.sum(F.coalesce(takes, F.lit(False)).cast("int")).over(before), F.lit(0)))
    # Metrics since the last item that took one share its number, and so does the item that takes the latest of them.
    waiting = F.last("_ttfb", ignorenulls=True).over(Window.partitionBy("run_id", "_taken").orderBy("position"))
    part = F.when(F.col("kind") == "tool", F.coalesce("function_name", F.lit("tool"))).otherwise(F.col("text"))
    items = s.withColumn("ttfb_ms", F.when(takes, waiting)).where("kind IS NOT NULL").groupBy("run_id", "item_no").agg(
        F.first("kind").alias("kind"), F.array_sort(F.collect_list(F.struct("position", part.alias("text")))).alias("parts"),
        F.max("ttfb_ms").alias("ttfb_ms"))
    text = F.when(F.col("kind") == "assistant", F.array_join(F.transform("parts", lambda p: p["text"]), " ")).otherwise(F.col("parts")[0]["text"])
    return items.select("run_id", F.col("item_no").cast("int").alias("item_no"), "kind", text.alias("text"), "ttfb_ms")


def tool_call_pairs(run_logs: DataFrame) -> DataFrame:
    """Tool call starts paired with their ends by call id within a run."""
    raw = distinct_entries(run_logs, FEEDBACK).where(
        F.col("type").isin("rtf-function-call-start", "rtf-function-call-end")
    ).withColumn("p", J.parse("payload"))
    is_start = F.col("type") == "rtf-function-call-start"
    rows = raw.select(
        "run_id", "seq", is_start.alias("is_start"),
        J.get("p", "$.tool_call_id").alias("tool_call_id"),
        J.get("p", "$.function_name").alias("function_name"),
        F.when(J.kind("p", "$.result") == "STRING", J.get("p", "$.result")).otherwise(
            J.to_text(J.node("p", "$.result"))
        ).alias("result"),
    )
    g = rows.groupBy("run_id", "tool_call_id").agg(
        F.min(F.when(F.col("is_start"), F.col("seq"))).alias("start_seq"),
        F.min(F.when(~F.col("is_start"), F.col("seq"))).alias("end_seq"),
        F.min_by(F.when(F.col("is_start"), F.col("function_name")), F.when(F.col("is_start"), F.col("seq"))).alias("_fs"),
        F.min_by(F.when(~F.col("is_start"), F.col("function_name")), F.when(~F.col("is_start"), F.col("seq"))).alias("_fe"),
        F.min_by(F.when(~F.col("is_start"), F.col("result")), F.when(~F.col("is_start"), F.col("seq"))).alias("result"),
    )
    return g.select(
        "run_id", "tool_call_id", F.coalesce("_fs", "_fe").alias("function_name"),
        F.when(F.col("end_seq").isNotNull(), "completed").otherwise("running").alias("status"),
        "start_seq", "end_seq", "result",
    )


def call_metrics(run_logs: DataFrame) -> DataFrame:
    """Speech turns, latency and first-byte time per run and per node."""
    s = sequenced_feedback(run_logs).select(
        "run_id", F.col("stamped_node").alias("node_id"), "type", "turn", "latency_seconds", "ttfb_seconds"
    )
    speech_turn = F.when(F.col("type") == "rtf-user-transcription", F.coalesce(F.col("turn"), F.lit(0)))
    lat = F.when(F.col("type") == "rtf-user-bot-latency", F.col("latency_seconds"))
    ttfb = F.when(F.col("type") == "rtf-ttfb-metric", F.col("ttfb_seconds"))
    aggs = [
        F.count_distinct(speech_turn).alias("speech_turns"),
        round_half_even(F.avg(lat), 2).alias("avg_latency_s"),
        round_half_even(F.max(lat), 2).alias("max_latency_s"),
        round_half_even(F.avg(ttfb), 2).alias("avg_ttfb_s"),
    ]
    per_run = s.groupBy("run_id").agg(*aggs).select(
        "run_id", F.lit("run").alias("level"), F.lit(None).cast("string").alias("node_id"),
        "speech_turns", "avg_latency_s", "max_latency_s", "avg_ttfb_s",
    )
    per_node = s.groupBy("run_id", "node_id").agg(*aggs).select(
        "run_id", F.lit("node").alias("level"), "node_id",
        "speech_turns", "avg_latency_s", "max_latency_s", "avg_ttfb_s",
    )
    return per_run.unionByName(per_node)


def iso_utc_text(ts):
    """UTC instant as ISO-8601 text with microseconds and a ``+00:00`` offset."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def export_transcripts(run_logs: DataFrame) -> DataFrame:
    """Plain-text transcript per run: ``[time] speaker: text`` lines ordered by seq."""
    e = distinct_entries(run_logs, FEEDBACK).withColumn("p", J.parse("payload"))
    keep = (F.col("type") == "rtf-bot-text") | (
        (F.col("type") == "rtf-user-transcription") & (J.get("p", "$.final", "boolean") == F.lit(True))
    )
    t = F.coalesce(parse_iso_utc(J.get("p", "$.timestamp")), parse_iso_utc(F.col("timestamp")))
    speaker = F.when(F.col("type") == "rtf-bot-text", "assistant").otherwise("user")
    prefix = F.when(t.isNotNull(), F.concat(F.lit("["), iso_utc_text(t), F.lit("] "))).otherwise(F.lit(""))
    line = F.concat(prefix, speaker, F.lit(": "), F.coalesce(J.get("p", "$.text"), F.lit("")), F.lit("\n"))
    lines = e.where(keep).select("run_id", "seq", line.alias("line"))
    return lines.groupBy("run_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "line"))), lambda s: s["line"]), "").alias("transcript"),
        F.count(F.lit(1)).cast("int").alias("lines"),
    )


def track_run_states(run_logs: DataFrame) -> DataFrame:
    """Current carrier state per run from its status callbacks."""
    e = distinct_entries(run_logs, CALLBACKS).withColumn("p", J.parse("payload"))
    e = e.select("run_id", "seq", J.get("p", "$.status").alias("status"),
                 parse_iso_utc(J.get("p", "$.timestamp")).alias("ts"))
    return run_states_from_callbacks(e)


def run_states_from_callbacks(cb: DataFrame) -> DataFrame:
    """Fold (run_id, seq, status, ts) callbacks into one state row per run."""
    terminal = F.col("status").isin(*TERMINAL_STATUSES)
    g = cb.groupBy("run_id").agg(
        F.max_by("status", "seq").alias("last_status"),
        F.min_by(F.when(terminal, F.struct("status", "ts")), F.when(terminal, F.col("seq"))).alias("_t"),
        F.count_distinct("seq").alias("callbacks"),
    )
    term = F.col("_t.status")
    tags = F.when(term.isNull() | (term == "completed"), F.array().cast("array<string>")).otherwise(
        F.array(F.lit("not_connected"), F.concat(F.lit("telephony_"), term))
    )
    return g.select(
        "run_id", "last_status", term.alias("terminal_status"), F.col("_t.ts").alias("finished_at"),
        "callbacks", tags.alias("tags"),
    )
