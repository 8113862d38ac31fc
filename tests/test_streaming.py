"""Each stream, fed in two drops with a restart and redelivered rows, ends equal to its batch twin."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import spark_rows
from voxframe.operators import campaigns as K
from voxframe.operators import events as E
from voxframe.sources import load_tables
from voxframe.streaming import jobs
from voxframe.streaming.sources import read_stream


def _drops(df, key):
    """Two landing drops: the second also redelivers a slice of the first."""
    first = df.where(F.pmod(F.xxhash64(key), F.lit(2)) == 0)
    second = df.where(F.pmod(F.xxhash64(key), F.lit(2)) == 1).unionByName(first.where(F.pmod(F.xxhash64(key), F.lit(5)) == 0))
    return first, second


def _run_twice(spark, df, key, start, table_name):
    land = tempfile.mkdtemp(prefix="land-")
    work = tempfile.mkdtemp(prefix="stream-")
    first, second = _drops(df, key)
    first.coalesce(2).write.parquet(os.path.join(land, "drop1"))
    for f in os.listdir(os.path.join(land, "drop1")):
        if f.endswith(".parquet"):
            os.link(os.path.join(land, "drop1", f), os.path.join(land, f"a-{f}"))
    src = read_stream(spark, land, table_name, glob="*.parquet")
    start(src, work).awaitTermination()
    second.coalesce(2).write.parquet(os.path.join(land, "drop2"))
    for f in os.listdir(os.path.join(land, "drop2")):
        if f.endswith(".parquet"):
            os.link(os.path.join(land, "drop2", f), os.path.join(land, f"b-{f}"))
    start(read_stream(spark, land, table_name, glob="*.parquet"), work).awaitTermination()
    return work


def _land(part, land, tag):
    """Write ``part`` and move its files into the flat landing folder under unique names."""
    staging = os.path.join(os.path.dirname(land), f"staging-{os.path.basename(land)}-{tag}")
    part.coalesce(1).write.parquet(staging)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.link(os.path.join(staging, f), os.path.join(land, f"{tag}-{f}"))


def _same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b.select(*ca))
    assert ra == rb
    assert ra


def test_run_log_ingest_equals_batch(spark, sf_dir):
    logs = load_tables(spark, sf_dir).run_logs
    work = _run_twice(spark, logs, "seq", lambda s, w: jobs.start_run_log_ingest(s, f"{w}/out", f"{w}/ck"), "run_logs")
    _same(spark.read.parquet(f"{work}/out"), E.typed_events(logs))


def test_run_states_equal_batch(spark, sf_dir):
    logs = load_tables(spark, sf_dir).run_logs
    work = _run_twice(spark, logs, "seq", lambda s, w: jobs.start_run_state_tracking(s, f"{w}/states", f"{w}/ck"), "run_logs")
    _same(jobs.run_states(spark, f"{work}/states"), E.track_run_states(logs))


def test_retry_stream_equals_batch(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    work = _run_twice(spark, t.run_logs, "seq",
                      lambda s, w: jobs.start_retry_planning(s, sf_dir, f"{w}/children", f"{w}/ck"), "run_logs")
    got = spark.read.parquet(f"{work}/children").drop("batch_id")
    want = K.plan_retries(t.queued_runs, t.runs, t.run_logs, t.campaigns).where(F.col("retry_reason").isin("busy", "no_answer"))
    _same(got, want)


def test_breaker_stream_equals_batch(spark):
    """Made-up outcomes: campaign 1 trips at its fourth outcome, campaign 2 never trips."""
    import datetime as dt

    from voxframe.streaming.breaker import monitor_failures

    base = dt.datetime(2026, 1, 1, 12, 0, 0)
    rows = []
    for i, st in enumerate(["completed", "failed", "completed", "failed", "failed", "error", "failed"]):
        rows.append((1, 100 + i, base + dt.timedelta(seconds=10 * i), st))
    rows.append((1, 200, base + dt.timedelta(seconds=30), "failed"))  # same instant as run 103
    for i in range(6):
        rows.append((2, 300 + i, base + dt.timedelta(seconds=40 * i), "completed" if i % 2 else "busy"))
    schema = "campaign_id long, run_id long, outcome_at timestamp, status string"
    outcomes = spark.createDataFrame(rows, schema)
    settings = spark.createDataFrame([(1, 0.5, 120, 4), (2, 0.5, 120, 3)],
                                     "campaign_id long, threshold double, window_s long, min_calls long")
    want = K.first_trips(K.failure_rate_from(outcomes, settings), outcomes)

    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="stream-")
    late_first = outcomes.where(F.col("run_id") % 2 == 1)
    rest = outcomes.where(F.col("run_id") % 2 == 0)
    # A tick per campaign far after the data advances event time past every outcome.
    ticks = spark.createDataFrame([(1, 0, base + dt.timedelta(days=30), None), (2, 0, base + dt.timedelta(days=30), None)], schema)
    ticks_later = spark.createDataFrame([(1, 0, base + dt.timedelta(days=31), None), (2, 0, base + dt.timedelta(days=31), None)], schema)
    stream_schema = outcomes.schema
    for i, part in enumerate([late_first, rest, ticks, ticks_later]):
        _land(part, land, f"drop{i}")
        src = spark.readStream.schema(stream_schema).option("pathGlobFilter", "*.parquet").parquet(land)
        q = (monitor_failures(src, settings, delay="10 days").writeStream.format("parquet")
             .option("checkpointLocation", f"{work}/ck").option("path", f"{work}/out")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    got = spark.read.schema(want.schema).parquet(f"{work}/out")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 1


def test_breaker_trips_again_after_a_resume(spark):
    """Made-up outcomes in drops that each restart the query: a trip, ignored failures, a resume, and a second trip."""
    import datetime as dt

    from voxframe.streaming.breaker import monitor_failures

    base = dt.datetime(2026, 1, 1, 12, 0, 0)
    schema = "campaign_id long, run_id long, outcome_at timestamp, status string"
    settings = spark.createDataFrame([(1, 0.5, 120, 3)], "campaign_id long, threshold double, window_s long, min_calls long")

    def at(minute: int, second: int = 0) -> dt.datetime:
        return base + dt.timedelta(minutes=minute, seconds=second)

    drops = [
        [(1, 1, at(0), "completed"), (1, 2, at(0, 10), "failed"), (1, 3, at(0, 10), "error"), (1, 4, at(0, 20), "failed")],
        [(1, 5, at(30), "failed"), (1, 6, at(30), "failed"), (1, 7, at(30), "failed"), (1, None, at(40), "resumed"), (1, 8, at(40), "failed")],
        [(1, 9, at(40, 30), "completed"), (1, 10, at(41), "failed")],
        [(1, 0, at(90), None)], [(1, 0, at(150), None)],
    ]
    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="stream-")
    for i, rows in enumerate(drops):
        _land(spark.createDataFrame(rows, schema), land, f"drop{i}")
        src = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").parquet(land)
        q = (monitor_failures(src, settings).writeStream.format("parquet").option("checkpointLocation", f"{work}/ck")
             .option("path", f"{work}/out").trigger(availableNow=True).start())
        q.awaitTermination()
    got = sorted((r.tripped_at, r.calls, r.failures, r.last_failures) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [(at(0, 10), 3, 2, [3, 2]), (at(41), 3, 2, [10, 8])]


def test_live_call_usage_emits_each_call_once(spark):
    """Made-up usage deltas of two calls, fed in two drops, then a late tick that closes both sessions."""
    import datetime as dt

    from voxframe.operators.usage_stream import aggregate_usage
    from voxframe.streaming.usage import live_call_usage

    base = dt.datetime(2026, 1, 1, 9, 0, 0)
    cols = "run_id long, ts timestamp, service string, processor string, model string, prompt_tokens long, " \
           "completion_tokens long, total_tokens long, cache_read_input_tokens long, cache_creation_input_tokens long, " \
           "characters double, seconds double"
    rows = [
        (1, base, "llm", "openai_llm", "gpt-x", 10, 5, 15, 0, 0, None, None),
        (1, base + dt.timedelta(seconds=20), "llm", "openai_llm", "gpt-x", 7, 1, 8, 2, 0, None, None),
        (1, base + dt.timedelta(seconds=25), "tts", "eleven_tts", "v1", None, None, None, None, None, 120.0, None),
        (2, base + dt.timedelta(minutes=5), "stt", "dg_stt", "nova", None, None, None, None, None, None, 30.5),
    ]
    deltas = spark.createDataFrame(rows, cols)
    want = aggregate_usage(deltas)
    # Event time only advances between micro-batches, so a session closed by the
    # first tick is emitted in the batch of the second.
    ticks = [spark.createDataFrame([(0, base + dt.timedelta(days=d), None, None, None, None, None, None, None, None, None, None)], cols)
             for d in (2, 3)]
    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="stream-")
    for i, part in enumerate([deltas.where("run_id = 1"), deltas.where("run_id = 2"), *ticks]):
        _land(part, land, f"drop{i}")
        src = spark.readStream.schema(deltas.schema).option("pathGlobFilter", "*.parquet").parquet(land)
        q = (live_call_usage(src, gap_s=1800, delay="1 hour").writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{work}/ck").option("path", f"{work}/out").trigger(availableNow=True).start())
        q.awaitTermination()
    got = spark.read.parquet(f"{work}/out").drop("ended_at")
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_live_call_usage_ends_with_the_marker(spark):
    """Made-up deltas: a call is emitted in the drop of its end marker, and a straggler changes nothing."""
    import datetime as dt

    from voxframe.operators.usage_stream import COUNTERS
    from voxframe.streaming.usage import live_call_usage

    base = dt.datetime(2026, 1, 1, 9, 0, 0)
    cols = "run_id long, ts timestamp, service string, processor string, model string, " + ", ".join(f"{c} long" for c in COUNTERS)

    def delta(run: int, second: int, service: str | None, n: int | None) -> tuple:
        return (run, base + dt.timedelta(seconds=second), service, "p" if service else None, None, n, *[None] * (len(COUNTERS) - 1))

    drops = [[delta(1, 0, "llm", 3), delta(2, 1, "llm", 1)], [delta(1, 5, "llm", 4), delta(1, 6, None, None)], [delta(1, 4, "llm", 9), delta(2, 7, "llm", 1)],
             [delta(2, 9, None, None)]]
    land, work, seen = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="stream-"), []
    for i, rows in enumerate(drops):
        _land(spark.createDataFrame(rows, cols), land, f"drop{i}")
        src = spark.readStream.schema(cols).option("pathGlobFilter", "*.parquet").parquet(land)
        (live_call_usage(src).writeStream.format("parquet").option("checkpointLocation", f"{work}/ck").option("path", f"{work}/out")
         .trigger(availableNow=True).start().awaitTermination())
        seen.append(sorted((r.run_id, r.service, r.model, r[4]) for r in spark.read.parquet(f"{work}/out").collect()))
    assert seen == [[], [(1, "llm", None, 7)], [(1, "llm", None, 7)], [(1, "llm", None, 7), (2, "llm", None, 2)]]


def test_live_call_usage_keeps_calls_of_one_state_apart(spark, monkeypatch):
    """Made-up deltas of 40 calls that share a state: a drop ends the even calls, the next one the others."""
    import datetime as dt

    from voxframe.operators.usage_stream import COUNTERS, aggregate_usage
    from voxframe.streaming import usage

    monkeypatch.setattr(usage, "CALL_GROUPS", 1)
    at, none = dt.datetime(2026, 1, 1, 9), [None] * (len(COUNTERS) - 1)
    cols = "run_id long, ts timestamp, service string, processor string, model string, " + ", ".join(f"{c} long" for c in COUNTERS)
    first = [(i, at, s, "p", None, i, *none) for i in range(40) for s in ("llm", "tts")] + [(i, at, None, None, None, None, *none) for i in range(0, 40, 2)]
    then = [(i, at, "llm", "p", None, 1, *none) for i in range(1, 40, 2)] + [(i, at, None, None, None, None, *none) for i in range(1, 40, 2)]
    land, work, seen = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="stream-"), []
    for i, rows in enumerate((first, then)):
        _land(spark.createDataFrame(rows, cols), land, f"drop{i}")
        (usage.live_call_usage(spark.readStream.schema(cols).option("pathGlobFilter", "*.parquet").parquet(land)).writeStream.format("parquet")
         .option("checkpointLocation", f"{work}/ck").option("path", f"{work}/out").trigger(availableNow=True).start().awaitTermination())
        seen.append(spark.read.parquet(f"{work}/out").count())
    want = aggregate_usage(spark.createDataFrame(first + then, cols))
    got = spark.read.parquet(f"{work}/out").select(*want.columns)
    assert seen == [40, 80] and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_idle_sessions_close_after_an_hour(spark):
    """Made-up activity: campaign 1 goes quiet, campaign 2 keeps busy until a later tick."""
    import datetime as dt

    from voxframe.streaming.jobs import idle_sessions

    base = dt.datetime(2026, 1, 1, 8, 0, 0)
    schema = "campaign_id long, ts timestamp"
    drops = [
        spark.createDataFrame([(1, base), (1, base + dt.timedelta(minutes=20)), (2, base)], schema),
        spark.createDataFrame([(2, base + dt.timedelta(minutes=50)), (2, base + dt.timedelta(minutes=100))], schema),
        spark.createDataFrame([(None, base + dt.timedelta(hours=5))], schema),
        spark.createDataFrame([(None, base + dt.timedelta(hours=6))], schema),
    ]
    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="stream-")
    for i, part in enumerate(drops):
        _land(part, land, f"drop{i}")
        src = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").parquet(land)
        q = (idle_sessions(src).writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{work}/ck")
             .option("path", f"{work}/out").trigger(availableNow=True).start())
        q.awaitTermination()
    got = sorted((r.campaign_id, r.last_activity_at) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [(1, base + dt.timedelta(minutes=20)), (2, base + dt.timedelta(minutes=100))]


def test_live_idle_campaigns_equal_the_batch_result(spark, tmp_path):
    """Made-up campaigns: one idle, one with an attempt still queued, one paused; then ticks that close the sessions."""
    import datetime as dt

    from voxframe.sources.tables import SCHEMAS

    base, now = dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 1, 12, 0, 30)

    def table(name: str, rows: list[dict]):
        df = spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows], SCHEMAS[name])
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return df

    campaigns = table("campaigns", [{"id": i, "state": s, "started_at": base} for i, s in ((1, "running"), (2, "running"), (3, "paused"))])
    queue = table("queued_runs", [{"id": i, "campaign_id": c, "state": s, "created_at": base + dt.timedelta(minutes=i)}
                                  for i, (c, s) in enumerate([(1, "processed"), (1, "failed"), (2, "queued"), (3, "processed")])])
    runs, logs = table("runs", []), table("run_logs", [])
    want = K.detect_idle_campaigns(campaigns, queue, runs, logs, now)
    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="stream-")
    activity = queue.select("campaign_id", F.col("created_at").alias("ts"))
    ticks = [spark.createDataFrame([(None, base + dt.timedelta(hours=h))], activity.schema) for h in (5, 6)]
    for i, part in enumerate([activity, *ticks]):
        _land(part, land, f"drop{i}")
        src = spark.readStream.schema(activity.schema).option("pathGlobFilter", "*.parquet").parquet(land)
        jobs.start_idle_campaign_detection(src, str(tmp_path), f"{work}/idle", f"{work}/ck", now=F.lit(now)).awaitTermination()
    got = spark.read.parquet(f"{work}/idle").select(*want.columns)
    assert list(map(tuple, got.collect())) == list(map(tuple, want.collect())) and got.count() == 1


def test_campaign_events_parse_as_a_stream(spark):
    from voxframe.operators.conversions import parse_campaign_events

    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="stream-")
    # Made-up orchestrator messages: one good, one cut short.
    msgs = spark.createDataFrame([('{"type": "campaign_paused", "campaign_id": 3, "reason": "breaker"}',),
                                  ('{"type": "campaign_started", "campaign_id": ',)], "message string")
    _land(msgs, land, "m")
    good, bad = parse_campaign_events(spark.readStream.schema("message string").option("pathGlobFilter", "*.parquet").parquet(land))
    for name, df in (("good", good), ("bad", bad)):
        df.writeStream.format("parquet").option("checkpointLocation", f"{work}/{name}-ck").option("path", f"{work}/{name}") \
            .trigger(availableNow=True).start().awaitTermination()
    assert [(r.type, r.campaign_id, r.reason) for r in spark.read.parquet(f"{work}/good").collect()] == [("campaign_paused", 3, "breaker")]
    assert [r.reason for r in spark.read.parquet(f"{work}/bad").collect()] == ["unparsable"]


def _write_tables(spark, folder, **tables):
    """Made-up rows of the named tables, each written as a folder of two files; the other tables are not there."""
    from voxframe.sources.tables import SCHEMAS

    for name, rows in tables.items():
        df = spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows], SCHEMAS[name])
        df.repartition(2).write.parquet(f"{folder}/{name}.parquet")
