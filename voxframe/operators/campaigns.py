"""Campaign jobs: call lists, queue statistics, retries, breakers and audits.

Sliding-window counts (failure rates, dial rates, concurrency) are computed
per key *and time bucket*: rows are partitioned by (key, bucket) and the rows
of the previous bucket that can still fall inside a window are copied in as
context.  A hot campaign or tenant is thus spread over as many tasks as it
has buckets, and every count stays exact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxframe.functions import json as J
from voxframe.functions.hashing import seeded_md5
from voxframe.functions.time import valid_zone
from voxframe.operators.events import track_run_states
from voxframe.session import materialize, release

FAILURE_STATUSES = ("failed", "error")
RETRY_REASONS = {"busy": "busy", "no-answer": "no_answer"}
REDIAL_REASONS = ("voicemail_detected", "telephony_no-answer", "telephony_busy")
MAX_CALL_SECONDS = 1200
DEFAULT_CONCURRENCY = 2


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- schedules


def calling_window(campaigns: DataFrame, ts: _dt.datetime) -> DataFrame:
    """Whether each campaign may dial at ``ts`` under its weekly schedule."""
    m = J.parse("orchestrator_metadata")
    c = campaigns.select(F.col("id").alias("campaign_id"), m.alias("m"))
    cfg_present = J.node("m", "$.schedule_config").isNotNull() & ~J.is_json_null("m", "$.schedule_config")
    enabled = F.coalesce(J.get("m", "$.schedule_config.enabled", "boolean"), F.lit(False))
    slots = F.try_variant_get(
        "m", "$.schedule_config.slots", "array<struct<day_of_week:int,start_time:string,end_time:string>>"
    )
    tz = F.coalesce(J.get("m", "$.schedule_config.timezone"), F.lit("UTC"))
    tz_ok = valid_zone(tz) == tz
    local = F.from_utc_timestamp(_ts(ts), valid_zone(tz))
    weekday = (F.dayofweek(local) + 5) % 7
    hhmm = F.date_format(local, "HH:mm")
    in_slot = F.exists(
        slots, lambda s: (s["day_of_week"] == weekday) & (s["start_time"] <= hhmm) & (hhmm < s["end_time"])
    )
    allowed = (
        ~cfg_present | ~enabled | F.coalesce(F.size(slots) <= 0, F.lit(True)) | ~tz_ok | F.coalesce(in_slot, F.lit(False))
    )
    return c.select("campaign_id", allowed.alias("allowed"))


def build_call_list(
    queued_runs: DataFrame, campaigns: DataFrame, now: _dt.datetime, n: int = 10, seed: int = 0
) -> DataFrame:
    """Next attempts per running campaign: due retries by time, then a seeded random fill."""
    open_ = campaigns.where(F.col("state") == "running").select(F.col("id").alias("campaign_id"))
    open_ = open_.join(calling_window(campaigns, now).where("allowed"), "campaign_id", "left_semi")
    cand = queued_runs.where(
        (F.col("state") == "queued") & (F.col("scheduled_for").isNull() | (F.col("scheduled_for") <= _ts(now)))
    ).join(open_, "campaign_id", "left_semi")
    is_retry = F.col("scheduled_for").isNotNull()
    order = Window.partitionBy("campaign_id").orderBy(
        F.when(is_retry, 0).otherwise(1),
        F.col("scheduled_for"),
        F.when(is_retry, F.lit("")).otherwise(seeded_md5(seed, F.col("id"))),
        F.col("id"),
    )
    ranked = cand.select("campaign_id", F.col("id").alias("queued_run_id"), is_retry.alias("is_retry"),
                         F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(
        "campaign_id", "queued_run_id", F.col("rank").cast("int").alias("rank"), "is_retry"
    )


# ---------------------------------------------------------------- queue


def queue_stats(queued_runs: DataFrame, campaigns: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per campaign: queue totals by state, due and future queued attempts (zeros when empty)."""
    s = F.col("state")
    agg = queued_runs.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "processed").alias("processed"),
        F.count_if(s == "queued").alias("queued"),
        F.count_if(s == "processing").alias("processing"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if((s == "queued") & (F.col("scheduled_for").isNull() | (F.col("scheduled_for") <= _ts(now)))).alias("due"),
        F.count_if((s == "queued") & (F.col("scheduled_for") > _ts(now))).alias("future"),
    )
    cols = ["total", "processed", "queued", "processing", "failed", "due", "future"]
    return campaigns.select(F.col("id").alias("campaign_id")).join(agg, "campaign_id", "left").select(
        "campaign_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def campaign_progress(
    campaigns: DataFrame, queued_runs: DataFrame, runs: DataFrame, run_logs: DataFrame
) -> DataFrame:
    """Percent of queue rows processed and runs whose last callback failed, was busy or unanswered."""
    q = queued_runs.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("state") == "processed").alias("processed")
    )
    states = track_run_states(run_logs).select("run_id", "last_status")
    failed = (
        runs.where(F.col("campaign_id").isNotNull()).select(F.col("id").alias("run_id"), "campaign_id")
        .join(states, "run_id")
        .groupBy("campaign_id")
        .agg(F.count_if(F.col("last_status").isin("failed", "busy", "no-answer")).alias("failed_calls"))
    )
    c = campaigns.select(F.col("id").alias("campaign_id")).join(q, "campaign_id", "left").join(failed, "campaign_id", "left")
    total = F.coalesce("total", F.lit(0)).cast("long")
    processed = F.coalesce("processed", F.lit(0)).cast("long")
    return c.select(
        "campaign_id", total.alias("total"), processed.alias("processed"),
        F.when(total == 0, F.lit(0.0)).otherwise(processed / total * 100).alias("percent_processed"),
        F.coalesce("failed_calls", F.lit(0)).cast("long").alias("failed_calls"),
    )


def retry_roots(queued_runs: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Root attempt and depth of every attempt, by pointer doubling over parent links.

    Each round joins every unresolved attempt to the current target of its
    pointer and jumps over it, so chains of length L resolve in about
    log2(L) rounds of ordinary shuffle joins.  A missing parent ends the chain
    (broken); pointers still unresolved after the rounds are cycles or lead
    into one (root null, broken).
    """
    q = queued_runs.select("id", "campaign_id", F.col("parent_queued_run_id").alias("parent"))
    ids = q.select(F.col("id").alias("parent"), F.lit(True).alias("_exists"))
    q = q.join(ids, "parent", "left")
    has_parent = F.col("parent").isNotNull()
    state = q.select(
        "id", "campaign_id",
        F.when(has_parent & F.col("_exists").isNotNull(), F.col("parent")).otherwise(F.col("id")).alias("ptr"),
        F.when(has_parent & F.col("_exists").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.when(~has_parent, F.lit(False)).when(F.col("_exists").isNull(), F.lit(True)).alias("broken"),
    )
    # ``broken`` is null while the chain is unresolved.  Every round's state
    # is materialised so the plan stays one join deep; the loop ends when no
    # pointer is left or a round resolves nothing (the rest are cycles).
    state = materialize(state)
    previous = None
    for _ in range(max_rounds):
        pending = state.where(F.col("broken").isNull()).count()
        if pending == 0 or pending == previous:
            break
        previous = pending
        hop = state.select(
            F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("dist").alias("dist2"),
            F.col("broken").alias("broken2"),
        )
        unresolved = F.col("broken").isNull()
        nxt = state.join(hop, "ptr", "left").select(
            "id", "campaign_id",
            F.when(unresolved, F.col("ptr2")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(unresolved, F.col("dist") + F.col("dist2")).otherwise(F.col("dist")).alias("dist"),
            F.when(unresolved, F.col("broken2")).otherwise(F.col("broken")).alias("broken"),
        )
        nxt = materialize(nxt)
        release(state)
        state = nxt
    resolved = F.col("broken").isNotNull()
    return state.select(
        "id", "campaign_id",
        F.when(resolved, F.col("ptr")).alias("root_id"),
        F.when(resolved, F.col("dist")).cast("int").alias("depth"),
        F.coalesce(F.col("broken"), F.lit(True)).alias("broken"),
    )


def _context_map(col: str = "context_variables") -> Column:
    return F.coalesce(J.string_map(J.parse(col)), F.create_map().cast("map<string,string>"))


def redial_candidates(
    queued_runs: DataFrame, runs: DataFrame, campaign_id: int, reasons=REDIAL_REASONS, roots: DataFrame | None = None
) -> DataFrame:
    """Contacts whose latest run in their retry tree carries a selected tag, as a fresh queue."""
    reasons = list(reasons or [])
    q = queued_runs.where(F.col("campaign_id") == campaign_id)
    if not reasons:
        return q.select(
            F.col("id").alias("root_queued_run_id"), "source_uuid", F.lit(None).cast("long").alias("latest_run_id"),
            _context_map().alias("context"),
        ).limit(0)
    roots = roots if roots is not None else retry_roots(queued_runs)
    tree = roots.where(F.col("campaign_id") == campaign_id).where(F.col("root_id").isNotNull()).select(
        F.col("id").alias("queued_run_id"), "root_id"
    )
    r = runs.where(F.col("queued_run_id").isNotNull()).select(
        F.col("id").alias("run_id"), "queued_run_id", "created_at",
        J.get(J.parse("gathered_context"), "$.call_tags", "array<string>").alias("tags"),
    ).join(tree, "queued_run_id")
    latest = r.groupBy("root_id").agg(F.max_by(F.struct("run_id", "tags"), F.struct("created_at", "run_id")).alias("l"))
    hit = latest.where(F.arrays_overlap(F.col("l.tags"), F.array(*[F.lit(x) for x in reasons])))
    root_rows = q.select(F.col("id").alias("root_id"), "source_uuid", _context_map().alias("context"))
    return hit.join(root_rows, "root_id").select(
        F.col("root_id").alias("root_queued_run_id"), "source_uuid", F.col("l.run_id").alias("latest_run_id"), "context"
    )


def attempt_outcomes(queued_runs: DataFrame, runs: DataFrame, states: DataFrame) -> DataFrame:
    """Per attempt with a run: retry reason (busy, no_answer, voicemail) and the time it is due from."""
    r = runs.where(F.col("queued_run_id").isNotNull()).select(
        F.col("id").alias("run_id"), "queued_run_id", "created_at",
        J.get(J.parse("gathered_context"), "$.call_tags", "array<string>").alias("tags"),
    ).join(states.select("run_id", "terminal_status", "finished_at"), "run_id", "left")
    r = r.groupBy("queued_run_id").agg(
        F.max_by(F.struct("run_id", "created_at", "tags", "terminal_status", "finished_at"), F.struct("created_at", "run_id")).alias("r")
    )
    status = F.col("r.terminal_status")
    reason = (
        F.when(status == "busy", "busy")
        .when(status == "no-answer", "no_answer")
        .when(F.coalesce(F.array_contains(F.col("r.tags"), "voicemail_detected"), F.lit(False)), "voicemail")
    )
    base = F.when(reason == "voicemail", F.col("r.created_at")).otherwise(F.col("r.finished_at"))
    return r.select("queued_run_id", reason.alias("retry_reason"), base.alias("base_time"))


def plan_retries(
    queued_runs: DataFrame, runs: DataFrame, run_logs: DataFrame, campaigns: DataFrame,
    states: DataFrame | None = None, include_final: bool = False,
) -> DataFrame:
    """Child attempts for attempts that ended busy, unanswered or in voicemail.

    With ``include_final`` the result also carries attempts that reached the
    retry limit (``final_failure`` true, child columns null).
    """
    states = states if states is not None else track_run_states(run_logs)
    out = attempt_outcomes(queued_runs, runs, states).where(F.col("retry_reason").isNotNull())
    cfg = campaigns.select(F.col("id").alias("campaign_id"), J.parse("retry_config").alias("rc")).select(
        "campaign_id",
        F.coalesce(J.get("rc", "$.enabled", "boolean"), F.lit(True)).alias("enabled"),
        F.coalesce(J.get("rc", "$.max_retries", "int"), F.lit(1)).alias("max_retries"),
        F.coalesce(J.get("rc", "$.retry_delay_seconds", "long"), F.lit(120)).alias("delay"),
        F.coalesce(J.get("rc", "$.retry_on_busy", "boolean"), F.lit(True)).alias("on_busy"),
        F.coalesce(J.get("rc", "$.retry_on_no_answer", "boolean"), F.lit(True)).alias("on_no_answer"),
        F.coalesce(J.get("rc", "$.retry_on_voicemail", "boolean"), F.lit(True)).alias("on_voicemail"),
    )
    children = queued_runs.where(F.col("parent_queued_run_id").isNotNull()).select(
        F.col("parent_queued_run_id").alias("id")
    ).distinct()
    q = queued_runs.select("id", "campaign_id", "source_uuid", "retry_count", "context_variables").join(
        out, F.col("id") == F.col("queued_run_id")
    ).join(cfg, "campaign_id").join(children, "id", "left_anti")
    switch = (
        F.when(F.col("retry_reason") == "busy", F.col("on_busy"))
        .when(F.col("retry_reason") == "no_answer", F.col("on_no_answer"))
        .otherwise(F.col("on_voicemail"))
    )
    q = q.where(F.col("enabled") & switch)
    at_limit = F.col("retry_count") >= F.col("max_retries")
    nxt = F.col("retry_count") + 1
    extra = F.create_map(
        F.lit("is_retry"), F.lit("true"), F.lit("retry_attempt"), nxt.cast("string"),
        F.lit("retry_reason"), F.col("retry_reason"),
    )
    ctx = F.map_concat(
        F.map_filter(_context_map(), lambda k, _v: ~k.isin("is_retry", "retry_attempt", "retry_reason")), extra
    )
    rows = q.select(
        "campaign_id",
        F.col("id").alias("parent_queued_run_id"),
        F.concat(F.col("source_uuid"), F.lit("_retry_"), nxt.cast("string")).alias("source_uuid"),
        nxt.cast("int").alias("retry_count"),
        "retry_reason",
        F.timestamp_add("SECOND", F.col("delay"), F.col("base_time")).alias("scheduled_for"),
        ctx.alias("context"),
        at_limit.alias("final_failure"),
    )
    if include_final:
        return rows
    return rows.where(~F.col("final_failure")).drop("final_failure")


# ---------------------------------------------------------------- outcomes


def campaign_outcome_rows(runs: DataFrame, states: DataFrame) -> DataFrame:
    """Terminal outcome per campaign run: (campaign_id, run_id, outcome_at, status)."""
    return (
        runs.where(F.col("campaign_id").isNotNull()).select(F.col("id").alias("run_id"), "campaign_id")
        .join(states.where(F.col("terminal_status").isNotNull()), "run_id")
        .select("campaign_id", "run_id", F.col("finished_at").alias("outcome_at"), F.col("terminal_status").alias("status"))
    )


def windowed_counts(
    rows: DataFrame, key: str, time_col: str, width_s: int, measures: dict[str, Column], aggs: dict[str, str],
    bucket_s: int | None = None,
) -> DataFrame:
    """For each row, aggregates over rows of the same key with time in (t - width, t].

    Rows are bucketed by time; each bucket also receives, as context, the rows
    of the preceding width of time, so a range-frame window partitioned by
    (key, bucket) sees every row it needs.  ``measures`` are columns to
    aggregate and ``aggs`` maps output name to ``"sum:<measure>"`` or
    ``"min:<measure>"``.
    """
    width_us = int(width_s) * 1_000_000
    bucket_us = int(bucket_s or max(3600, width_s * 32)) * 1_000_000
    t = F.unix_micros(F.col(time_col))
    base = rows.select("*", t.alias("_t"), *[m.alias(f"_m_{k}") for k, m in measures.items()]).where(F.col("_t").isNotNull())
    own = base.withColumn("_b", F.floor(F.col("_t") / bucket_us)).withColumn("_own", F.lit(True))
    spill = (
        base.withColumn("_b", F.floor(F.col("_t") / bucket_us) + 1)
        .where(F.col("_t") > F.col("_b") * bucket_us - width_us)
        .withColumn("_own", F.lit(False))
    )
    both = own.unionByName(spill)
    w = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(-(width_us - 1), 0)
    exprs = []
    for name, spec in aggs.items():
        fn, m = spec.split(":")
        col = F.col(f"_m_{m}")
        exprs.append((F.sum(col) if fn == "sum" else F.min(col)).over(w).alias(name))
    out = both.select("*", *exprs).where(F.col("_own"))
    return out.drop("_t", "_b", "_own", *[f"_m_{k}" for k in measures])


def breaker_settings(campaigns: DataFrame) -> DataFrame:
    m = J.parse("orchestrator_metadata")
    c = campaigns.select(F.col("id").alias("campaign_id"), m.alias("m"))
    return c.where(
        J.node("m", "$.circuit_breaker").isNotNull()
        & F.coalesce(J.get("m", "$.circuit_breaker.enabled", "boolean"), F.lit(False))
    ).select(
        "campaign_id",
        F.coalesce(J.get("m", "$.circuit_breaker.failure_threshold", "double"), F.lit(0.5)).alias("threshold"),
        F.coalesce(J.get("m", "$.circuit_breaker.window_seconds", "long"), F.lit(120)).alias("window_s"),
        F.coalesce(J.get("m", "$.circuit_breaker.min_calls_in_window", "long"), F.lit(5)).alias("min_calls"),
    )


def interval_changes(begin: Column, end: Column, stretch: Column) -> Column:
    """What an interval [begin, end) adds to the running number of open ones, as rows for ``inline``.

    ``part``, ``at``, ``by`` and ``own``: one more at its begin (its own row), one less at its end.
    Time is cut into stretches, and running sums are taken within one, so that no key is summed
    in one task.  An interval that reaches into the next stretch is added again at its start; it
    must not be longer than a stretch.  All times are whole microseconds.
    """
    first, last = F.floor(begin / stretch), F.floor(end / stretch)

    def change(part: Column, at: Column, by: int, own: bool) -> Column:
        return F.struct(part.alias("part"), at.alias("at"), F.lit(by).alias("by"), F.lit(own).alias("own"))

    again = F.when(last > first, F.array(change(last, last * stretch, 1, False))).otherwise(F.array())
    return F.concat(F.array(change(first, begin, 1, True), change(last, end, -1, False)), again)


def failure_rate_from(outcomes: DataFrame, settings: DataFrame) -> DataFrame:
    """Breaker counts per outcome, in one pass whatever the campaigns' window widths.

    An outcome is open from its time until its campaign's window has passed, so the
    number of open ones is the count inside the trailing window.
    """
    at, width = F.unix_micros("outcome_at"), F.col("window_s") * 1_000_000
    o = outcomes.where("outcome_at IS NOT NULL").join(settings, "campaign_id").select(
        "campaign_id", "run_id", "outcome_at", "status", "min_calls", "threshold",
        F.inline(interval_changes(at, at + width, F.greatest(F.lit(3_600_000_000), width * 32))))
    w = Window.partitionBy("campaign_id", "part").orderBy("at")
    failed = F.when(F.col("status").isin(*FAILURE_STATUSES), F.col("by")).otherwise(0)
    return o.withColumn("calls", F.sum("by").over(w)).withColumn("failures", F.sum(failed).over(w)).where("own").select(
        "campaign_id", "run_id", "outcome_at", "status", "calls", "failures",
        ((F.col("calls") >= F.col("min_calls")) & (F.col("failures") / F.col("calls") >= F.col("threshold"))).alias("tripped"),
    )


def failure_rate(run_logs: DataFrame, runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    outcomes = campaign_outcome_rows(runs, track_run_states(run_logs))
    return failure_rate_from(outcomes, breaker_settings(campaigns))


def first_trips(rates: DataFrame, outcomes: DataFrame, k: int = 20) -> DataFrame:
    """Earliest tripped outcome per campaign with its counts and latest ``k`` failures up to then."""
    trips = rates.where("tripped").groupBy("campaign_id").agg(
        F.min_by(F.struct("outcome_at", "run_id", "calls", "failures"), F.struct("outcome_at", "run_id")).alias("t")
    ).select("campaign_id", F.col("t.outcome_at").alias("tripped_at"), F.col("t.calls").alias("calls"),
             F.col("t.failures").alias("failures"))
    fails = outcomes.where(F.col("status").isin(*FAILURE_STATUSES)).join(trips.select("campaign_id", "tripped_at"), "campaign_id")
    fails = fails.where(F.col("outcome_at") <= F.col("tripped_at"))
    w = Window.partitionBy("campaign_id").orderBy(F.col("outcome_at").desc(), F.col("run_id").desc())
    last = fails.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).groupBy("campaign_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "run_id"))), lambda s: s["run_id"]).alias("last_failures")
    )
    return trips.join(last, "campaign_id", "left").select(
        "campaign_id", "tripped_at", "calls", "failures", (F.col("failures") / F.col("calls")).alias("failure_rate"),
        F.coalesce("last_failures", F.array().cast("array<bigint>")).alias("last_failures"),
    )


def monitor_campaign_failures(run_logs: DataFrame, runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Batch twin of the live breaker: first trip per campaign."""
    outcomes = campaign_outcome_rows(runs, track_run_states(run_logs))
    rates = failure_rate_from(outcomes, breaker_settings(campaigns))
    return first_trips(rates, outcomes.join(breaker_settings(campaigns).select("campaign_id"), "campaign_id"))


def recent_failures(run_logs: DataFrame, runs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` latest failed outcomes per campaign (top-k per key, planned as a partial limit)."""
    outcomes = campaign_outcome_rows(runs, track_run_states(run_logs)).where(F.col("status").isin(*FAILURE_STATUSES))
    w = Window.partitionBy("campaign_id").orderBy(F.col("outcome_at").desc_nulls_last(), F.col("run_id").desc())
    return outcomes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "campaign_id", "run_id", "outcome_at", F.col("status").alias("reason"), F.col("rank").cast("int").alias("rank")
    )


def dial_rate_audit(runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign calls per organization in each trailing second, against the campaigns' dial rates."""
    camp = campaigns.select(F.col("id").alias("campaign_id"), "organization_id", "rate_limit_per_second")
    r = runs.where(F.col("campaign_id").isNotNull()).select(F.col("id").alias("run_id"), "campaign_id", "created_at").join(camp, "campaign_id")
    out = windowed_counts(
        r, "organization_id", "created_at", 1,
        {"one": F.lit(1), "rate": F.col("rate_limit_per_second")},
        {"calls": "sum:one", "rate_limit": "min:rate"},
        bucket_s=3600,
    )
    return out.select(
        "run_id", "organization_id", "created_at", F.col("calls").cast("long").alias("calls"),
        F.col("rate_limit").cast("int").alias("rate_limit"), (F.col("calls") > F.col("rate_limit")).alias("over_limit"),
    )


def concurrency_audit(
    runs: DataFrame, run_logs: DataFrame, campaigns: DataFrame, organizations: DataFrame, bucket_s: int = 86400
) -> DataFrame:
    """Simultaneous campaign calls per organization at each call start, against the limits.

    A call occupies [start, end), its own start in any case: a callback from before the
    start ends the call there.
    """
    camp = campaigns.select(
        F.col("id").alias("campaign_id"), "organization_id",
        J.get(J.parse("orchestrator_metadata"), "$.max_concurrency", "int").alias("max_conc"),
    )
    orgs = organizations.select(F.col("id").alias("organization_id"), "concurrent_call_limit")
    states = track_run_states(run_logs).select("run_id", "finished_at")
    begin, most = F.unix_micros("created_at"), MAX_CALL_SECONDS * 1_000_000
    end = F.greatest(begin, F.least(F.coalesce(F.unix_micros("finished_at"), begin + most), begin + most))
    limits = F.least(F.coalesce("max_conc", F.lit(DEFAULT_CONCURRENCY)), F.coalesce("concurrent_call_limit", F.lit(DEFAULT_CONCURRENCY)))
    r = (
        runs.where(F.col("campaign_id").isNotNull() & F.col("created_at").isNotNull())
        .select(F.col("id").alias("run_id"), "campaign_id", "created_at")
        .join(camp, "campaign_id").join(states, "run_id", "left").join(orgs, "organization_id", "left")
        .select("run_id", "organization_id", "created_at", limits.cast("int").alias("max_active"), (end == begin).cast("int").alias("over"),
                F.inline(interval_changes(begin, end, F.lit(bucket_s * 1_000_000))))
    )
    w = Window.partitionBy("organization_id", "part").orderBy("at")
    return r.withColumn("active", F.sum("by").over(w) + F.col("over")).where("own").select(
        "run_id", "organization_id", "created_at", "active", "max_active", (F.col("active") > F.col("max_active")).alias("over_limit"))


def campaign_outcomes(
    campaigns: DataFrame, queued_runs: DataFrame, runs: DataFrame, run_logs: DataFrame
) -> DataFrame:
    """Per campaign funnel: contacts, attempts, runs, connected, busy, no answer, failed, retried, transfers."""
    q = queued_runs.groupBy("campaign_id").agg(
        F.count_if(F.col("retry_count") == 0).alias("contacts"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("retry_count") > 0).alias("retried"),
    )
    states = track_run_states(run_logs).select("run_id", "terminal_status")
    r = runs.where(F.col("campaign_id").isNotNull()).select(
        F.col("id").alias("run_id"), "campaign_id",
        (J.get(J.parse("gathered_context"), "$.mapped_call_disposition") == "XFER").alias("xfer"),
    ).join(states, "run_id", "left")
    t = F.col("terminal_status")
    ra = r.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(t == "completed").alias("connected"),
        F.count_if(t == "busy").alias("busy"),
        F.count_if(t == "no-answer").alias("no_answer"),
        F.count_if(t.isin("failed", "error")).alias("failed"),
        F.count_if(F.coalesce("xfer", F.lit(False))).alias("xfer"),
    )
    cols = ["contacts", "attempts", "runs", "connected", "busy", "no_answer", "failed", "retried", "xfer"]
    return campaigns.select(F.col("id").alias("campaign_id")).join(q, "campaign_id", "left").join(ra, "campaign_id", "left").select(
        "campaign_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def detect_idle_campaigns(
    campaigns: DataFrame, queued_runs: DataFrame, runs: DataFrame, run_logs: DataFrame, now: _dt.datetime,
    idle_seconds: int = 3600,
) -> DataFrame:
    """Running campaigns with nothing queued or in flight and no activity for ``idle_seconds``."""
    from voxframe.functions.time import parse_iso_utc
    from voxframe.operators.events import CALLBACKS, distinct_entries

    running = campaigns.where(F.col("state") == "running").select(F.col("id").alias("campaign_id"), "started_at")
    busy_q = queued_runs.where(F.col("state").isin("queued", "processing")).select("campaign_id")
    busy_r = runs.where(F.col("state").isin("initialized", "running") & F.col("campaign_id").isNotNull()).select("campaign_id")
    cand = running.join(busy_q, "campaign_id", "left_anti").join(busy_r, "campaign_id", "left_anti")
    qa = queued_runs.select("campaign_id", F.greatest("created_at", "processed_at").alias("t"))
    ra = runs.where(F.col("campaign_id").isNotNull()).select("campaign_id", F.col("created_at").alias("t"))
    cb = distinct_entries(run_logs, CALLBACKS).select(
        "run_id", parse_iso_utc(J.get(J.parse("payload"), "$.timestamp")).alias("t")
    ).join(runs.select(F.col("id").alias("run_id"), "campaign_id").where(F.col("campaign_id").isNotNull()), "run_id").select("campaign_id", "t")
    last = qa.unionByName(ra).unionByName(cb).groupBy("campaign_id").agg(F.max("t").alias("t"))
    counts = queued_runs.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("state") == "processed").alias("processed")
    )
    c = cand.join(last, "campaign_id", "left").join(counts, "campaign_id", "left")
    last_at = F.coalesce(F.col("t"), F.col("started_at"))
    idle = F.floor((F.unix_micros(_ts(now)) - F.unix_micros(last_at)) / 1_000_000).cast("long")
    return c.select(
        "campaign_id", last_at.alias("last_activity_at"), idle.alias("idle_seconds"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"), F.coalesce("processed", F.lit(0)).cast("long").alias("processed"),
    ).where(F.col("idle_seconds") >= idle_seconds)


def derive_call_tags(runs: DataFrame, run_logs: DataFrame, queued_runs: DataFrame) -> DataFrame:
    """Full, sorted tag set of each completed run."""
    from voxframe.operators.events import FEEDBACK, distinct_entries

    spoke = (
        distinct_entries(run_logs, FEEDBACK)
        .where((F.col("type") == "rtf-user-transcription") & (J.get(J.parse("payload"), "$.final", "boolean") == F.lit(True)))
        .select("run_id").distinct().withColumn("spoke", F.lit(True))
    )
    states = track_run_states(run_logs).select("run_id", F.col("tags").alias("carrier_tags"))
    empty = F.array().cast("array<string>")
    retry = F.when(
        (F.col("retry_count") > 0) & F.col("retry_reason").isNotNull(),
        F.array(F.lit("retry"), F.concat(F.lit("retry_reason_"), F.col("retry_reason"))),
    ).otherwise(empty)
    # The second key spreads runs without an attempt, which match nothing, over all tasks.
    attempts = queued_runs.select(F.col("id").alias("queued_run_id"), F.when(F.col("id").isNotNull(), 0).alias("spread"), retry.alias("retry_tags"))
    g = J.parse("gathered_context")
    r = runs.where(F.col("state") == "completed").select(
        F.col("id").alias("run_id"), "queued_run_id", F.when(F.col("queued_run_id").isNull(), F.hash("id")).otherwise(0).alias("spread"), g.alias("g"))
    stored = F.coalesce(J.get("g", "$.call_tags", "array<string>"), empty)
    disp = J.string_field("g", "$.call_disposition")
    gm = F.coalesce(J.string_map("g"), F.create_map().cast("map<string,string>"))
    tag_values = F.map_values(F.map_filter(gm, lambda k, v: k.startswith("tag_") & v.isNotNull() & (v != "")))
    own = F.concat(stored, F.when(disp != "", F.array(disp)).otherwise(empty), tag_values)
    # Only the tags go through the joins, not the whole context.
    r = r.select("run_id", "queued_run_id", "spread", own.alias("own_tags"))
    r = r.join(spoke, "run_id", "left").join(states, "run_id", "left").join(attempts, ["queued_run_id", "spread"], "left")
    tags = F.concat(
        "own_tags",
        F.when(F.col("spoke"), F.array(F.lit("user_speech"))).otherwise(empty),
        F.coalesce("carrier_tags", empty),
        F.coalesce("retry_tags", empty),
    )
    return r.select("run_id", F.array_sort(F.array_distinct(F.array_compact(tags))).alias("tags"))


def export_campaign_results(campaigns: DataFrame, queued_runs: DataFrame, runs: DataFrame, run_logs: DataFrame) -> DataFrame:
    """What became of each contact of a campaign: its attempts and calls, and the outcome of its last call.

    A contact is a first attempt with all retries that lead back to it.
    Attempts in a circle lead back to none and are left out.
    """
    roots = retry_roots(queued_runs).where("root_id is not null").select(F.col("id").alias("queued_run_id"), "root_id")
    attempts = roots.groupBy("root_id").agg(F.count(F.lit(1)).alias("attempts"))
    first = queued_runs.join(campaigns.select(F.col("id").alias("campaign_id")), "campaign_id", "left_semi").select(
        F.col("id").alias("root_id"), "campaign_id", "source_uuid",
        J.get(J.parse("context_variables"), "$.phone_number").alias("phone_number"))
    called = runs.where("queued_run_id is not null").select(
        "queued_run_id", "id", "created_at", J.parse("usage_info").alias("u"), J.parse("gathered_context").alias("g"))
    called = called.select(
        "queued_run_id", "id", "created_at", J.number_field("u", "$.call_duration_seconds").alias("seconds"),
        J.get("g", "$.mapped_call_disposition").alias("disposition"), J.string_map("g", "$.extracted_variables").alias("variables"))
    calls = called.join(roots, "queued_run_id").groupBy("root_id").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("seconds").alias("seconds"),
        F.max_by(F.struct("id", "disposition", "variables"), F.struct("created_at", "id")).alias("last"))
    outcomes = track_run_states(run_logs).select(F.col("run_id").alias("last_run_id"), F.col("terminal_status").alias("outcome"))
    found = first.join(attempts, "root_id").join(calls, "root_id", "left").withColumn("last_run_id", F.col("last.id"))
    return found.join(outcomes, "last_run_id", "left").select(
        "campaign_id", F.col("root_id").alias("root_queued_run_id"), "source_uuid", "phone_number", "attempts",
        F.coalesce("calls", F.lit(0)).cast("long").alias("calls"), F.coalesce("seconds", F.lit(0.0)).alias("talk_seconds"),
        "last_run_id", "outcome", F.col("last.disposition").alias("disposition"),
        F.coalesce("last.variables", F.create_map().cast("map<string,string>")).alias("variables"))
