"""Templates, JSON repair and carrier statuses on small hand-made inputs (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from voxframe.functions.templates import render
from voxframe.operators.carriers import normalize_status_callbacks
from voxframe.operators.dialogue import repair_json_column, repair_text

NOW = dt.datetime(2026, 3, 2, 15, 4, 5, tzinfo=dt.timezone.utc)


def test_render_paths_defaults_and_builtins():
    ctx = {"first_name": "Ada", "empty": "", "order": {"id": 7, "items": [1, 2]}}
    assert render("Hi {{ first_name }}!", ctx, NOW) == "Hi Ada!"
    assert render("{{order.id}} {{order.items}} {{order}}", ctx, NOW) == '7 [1, 2] {"id": 7, "items": [1, 2]}'
    assert render("{{missing}}|{{ empty | fallback:friend }}|{{ empty | fallback }}", ctx, NOW) == "|friend|Empty"
    assert render("{{ missing | there }}", ctx, NOW) == "there"
    assert render("{{current_weekday}} {{current_time_Asia/Kolkata}}", ctx, NOW) == "Monday 2026-03-02 20:34:05 IST"
    assert render("line\\nnext", ctx, NOW) == "line\nnext"


def test_repair_text_order_of_attempts():
    assert repair_text("  ") == ("{}", "blank")
    assert repair_text('{"a": 1}') == ('{"a": 1}', "whole")
    assert repair_text('Here:\n```json\n{"b": [1]}\n```') == ('{"b": [1]}', "fence")
    assert repair_text('noise {"c": "}"} tail {"d": 2}') == ('{"c": "}"}', "braces")
    assert repair_text("list [1, 2] end") == ("[1, 2]", "brackets")
    assert json.loads(repair_text("plain words")[0]) == {"raw": "plain words"}


def test_repair_column_uses_native_path_and_udf(spark):
    df = spark.createDataFrame([(1, '{"a":1}'), (2, "x {\"b\": 2} y"), (3, None), (4, "nothing")], "id int, t string")
    got = {r.id: (json.loads(r.repaired), r.method) for r in repair_json_column(df, "t").collect()}
    assert got == {1: ({"a": 1}, "whole"), 2: ({"b": 2}, "braces"), 3: ({}, "blank"), 4: ({"raw": "nothing"}, "raw")}


def test_carrier_spellings_map_to_common_statuses(spark):
    rows = [
        (1, "telephony_status_callbacks", 0, None, None, None, None, None, '{"status": "NO_ANSWER", "provider": "twilio"}'),
        (1, "telephony_status_callbacks", 1, None, None, None, None, None, '{"status": "timeout", "provider": "vonage"}'),
        (1, "telephony_status_callbacks", 2, None, None, None, None, None, '{"status": "weird", "provider": "ari"}'),
        (1, "telephony_status_callbacks", 2, None, None, None, None, None, '{"status": "weird", "provider": "ari"}'),
    ]
    df = spark.createDataFrame(rows, "run_id long, log string, seq long, type string, timestamp string, turn int, "
                                     "node_id string, node_name string, payload string")
    got = sorted((r.seq, r.status) for r in normalize_status_callbacks(df).collect())
    assert got == [(0, "no-answer"), (1, "no-answer"), (2, "weird")]


def _logs(spark, payloads: list[tuple[str, str, dict]]):
    rows = [(1, log, i, typ, "2026-01-01T00:00:00Z", 0, None, None, json.dumps(p)) for i, (log, typ, p) in enumerate(payloads)]
    return spark.createDataFrame(rows, "run_id long, log string, seq long, type string, timestamp string, turn int, "
                                       "node_id string, node_name string, payload string")


def test_each_carrier_has_its_own_statuses(spark):
    cases = {("twilio", "in-progress"): "in-progress", ("twilio", "queued"): "queued", ("plivo", "in-progress"): "answered",
             ("plivo", "StopStream"): "completed", ("vonage", "rejected"): "busy", ("vonage", "started"): "initiated",
             ("cloudonix", "CONGESTION"): "failed", ("cloudonix", "NOANSWER"): "no-answer", ("telnyx", "call.answered"): "in-progress",
             ("ari", "Up"): "answered", ("vobiz", "completed"): "completed"}
    df = _logs(spark, [("telephony_status_callbacks", None, {"provider": p, "status": s}) for p, s in cases])
    assert {(r.provider, r.raw_status): r.status for r in normalize_status_callbacks(df).collect()} == cases


def test_history_names_tools_and_unwraps_replies(spark):
    from voxframe.operators.dialogue import conversation_history

    feedback = [
        ("rtf-user-transcription", {"text": "Hi", "final": True}), ("rtf-function-call-start", {"function_name": "look_up", "tool_call_id": "a"}),
        ("rtf-function-call-end", {"tool_call_id": "a", "result": json.dumps({"status": "ok", "data": "found"})}),
        ("rtf-function-call-end", {"function_name": "send", "result": {"status": "ok", "status_code": 200, "sent": 1}}),
        ("rtf-function-call-end", {"function_name": "transition_to_end", "tool_call_id": "b", "result": {"status": "done"}}),
        ("rtf-function-call-end", {"result": "plain " + "x" * 3000}), ("rtf-bot-text", {"text": "Bye"}),
    ]
    (row,) = conversation_history(_logs(spark, [("realtime_feedback_events", t, p) for t, p in feedback])).collect()
    assert row.history.split("\n") == ["user: Hi", "tool look_up: found", 'tool send: {"sent":1}',
                                       "tool unknown: plain " + "x" * 1994 + "...(truncated)", "assistant: Bye"]


def test_webhook_payloads_see_the_whole_context(spark):
    from voxframe.operators.prompts import webhook_context

    run = (5, "call 5", 3, 2, 9, "completed", dt.datetime(2026, 1, 2, 3, 4, 5), "tok", '{"a": 1}', None, '{"total": 7}', '{"qa_results": []}')
    runs = spark.createDataFrame([run, (*run[:7], None, *run[8:])], "id long, name string, workflow_id long, definition_id long, campaign_id long, state string, "
                                 "created_at timestamp, public_access_token string, initial_context string, gathered_context string, usage_info string, annotations string")
    workflows = spark.createDataFrame([(3, "Support")], "id long, name string")
    with_links, without = (json.loads(r.context) for r in webhook_context(runs, workflows, "https://files.invalid/").orderBy(runs.public_access_token.desc()).collect())
    assert with_links == {
        "workflow_run_id": 5, "workflow_run_name": "call 5", "workflow_id": 3, "workflow_name": "Support", "campaign_id": 9,
        "call_time": "2026-01-02T03:04:05+00:00", "initial_context": {"a": 1}, "gathered_context": {}, "cost_info": {"total": 7},
        "annotations": {"qa_results": []}, "recording_url": "https://files.invalid/tok/recording", "transcript_url": "https://files.invalid/tok/transcript"}
    assert without == {**with_links, "recording_url": None, "transcript_url": None}


def test_rewind_hides_later_turns_and_repeated_transitions(spark):
    from voxframe.operators.chat import chat_to_events, visible_chat_turns

    base = dt.datetime(2026, 1, 1)
    turns = spark.createDataFrame(
        [(1, 10, 0, "system", "node A", base, True), (1, 11, 1, "user", "hi", base + dt.timedelta(seconds=1), True),
         (1, 12, 2, "system", "node A", base + dt.timedelta(seconds=2), True),
         (1, 13, 3, "assistant", "hello", base + dt.timedelta(seconds=3), True),
         (1, 14, 4, "user", "again", base + dt.timedelta(seconds=4), True),
         (2, 20, 0, "user", "x", base, True), (2, 21, 1, "assistant", "y", base, False)],
        "session_id long, turn_id long, position int, role string, text string, created_at timestamp, completed boolean")
    sessions = spark.createDataFrame([(1, 13), (2, None)], "session_id long, cursor_turn_id long")
    vis = {(r.session_id, r.turn_id): (r.visible, r.is_last_completed) for r in visible_chat_turns(turns, sessions).collect()}
    assert vis[(1, 13)] == (True, True) and vis[(1, 14)] == (False, False)
    assert vis[(2, 20)] == (True, True) and vis[(2, 21)] == (True, False)
    ev = [(r.seq, r.type) for r in chat_to_events(turns, sessions).where("session_id = 1").orderBy("seq").collect()]
    assert ev == [(1, "rtf-node-transition"), (2, "rtf-user-transcription"), (3, "rtf-bot-text")]


def test_realign_text_rules(spark):
    from voxframe.operators.dialogue import realign_text, realign_transcripts

    ref = "Hello, Mr. Smith. How are you today?"
    assert realign_text(ref, "HowareYoutoday") == "HowareYoutoday"  # letters differ: unchanged
    assert realign_text(ref, "Howareyoutoday") == "How are you today"
    df = spark.createDataFrame([(ref, "Howareyoutoday"), (ref, "Hello"), (ref, "SmithHowareyoutodayplus")], "r string, s string")
    got = [row.realigned for row in realign_transcripts(df, "r", "s").orderBy("s").collect()]
    assert got == ["Hello", "How are you today", "SmithHowareyoutodayplus"]


def test_filter_list_respects_allowed_and_ignores_bad_entries(spark, sf_dir):
    from voxframe.operators.runs import USAGE_VIEW_ATTRIBUTES, filter_runs, search_runs
    from voxframe.sources import load_tables

    runs = load_tables(spark, sf_dir).runs
    filters = [
        {"attribute": "workflow_id", "type": "id", "value": 1},
        {"attribute": "status", "type": "text", "value": "completed"},
        {"attribute": "nonsense", "type": "text", "value": "x"},
        {"attribute": "tags", "type": "list", "value": []},
        {"attribute": "duration", "type": "range", "value": {"min": 10}},
    ]
    got = filter_runs(runs, filters, allowed=USAGE_VIEW_ATTRIBUTES).collect()
    want = search_runs(runs, workflow_id=1, min_duration=10.0).collect()
    assert [r.id for r in got] == [r.id for r in want] and got[0].total == want[0].total


def test_convert_times_across_zones(spark):
    from voxframe.operators.reports import convert_times

    df = spark.createDataFrame([(dt.datetime(2026, 7, 1, 9, 0),), (dt.datetime(2026, 1, 15, 9, 0),)], "t timestamp_ntz")
    got = sorted((str(r.converted), r.is_dst, r.offset_change)
                 for r in convert_times(df, "t", "America/New_York", "Asia/Kolkata").collect())
    assert got == [("2026-01-15 19:30:00", False, "+10h30m"), ("2026-07-01 18:30:00", False, "+9h30m")]


def test_reportable_runs_and_tenant_listing(spark, sf_dir):
    import json as _json

    import pytest

    from voxframe.operators.runs import list_active, reportable_runs
    from voxframe.sources import load_tables

    t = load_tables(spark, sf_dir)
    got = [r.id for r in reportable_runs(t.runs, workflow_id=1).collect()]
    want = sorted(
        (r for r in t.runs.collect() if r.workflow_id == 1 and r.is_completed is True
         and "call_duration_seconds" in _json.loads(r.cost_info)),
        key=lambda r: (r.created_at, r.id), reverse=True)
    assert got == [r.id for r in want] and got
    with pytest.raises(ValueError):
        reportable_runs(t.runs, workflow_id=1, campaign_id=2)
    docs = list_active(t.kb_documents, 1, processing_status="completed").collect()
    assert docs and all(d.organization_id == 1 and d.is_active and d.processing_status == "completed" for d in docs)
    assert [(d.created_at, d.id) for d in docs] == sorted(((d.created_at, d.id) for d in docs), reverse=True)


def test_filter_list_date_range_and_cost(spark, sf_dir):
    from voxframe.operators.runs import filter_runs, search_runs
    from voxframe.sources import load_tables

    runs = load_tables(spark, sf_dir).runs
    filters = [
        {"attribute": "date_range", "type": "range", "value": {"start": "2026-01-10", "end": "2026-02-10"}},
        {"attribute": "tokenUsage", "type": "range", "value": {"min": "0.01", "max": ""}},
        {"attribute": "workflow_id", "type": "id", "value": "abc"},
    ]
    got = filter_runs(runs, filters, sort_by="created_at", descending=False, limit=30).collect()
    want = search_runs(runs, start="2026-01-10", end="2026-02-10", min_cost=0.01, sort_by="created_at",
                       descending=False, limit=30).collect()
    assert got and [r.id for r in got] == [r.id for r in want] and got[0].total == want[0].total


def test_daylight_saving_follows_the_zone_database(spark):
    """Also where a zone changes its standard time, and where winter is the exception."""
    import zoneinfo

    from pyspark.sql import functions as F

    from voxframe.functions.time import daylight_rules, is_daylight

    zones = ["Europe/Berlin", "Asia/Pyongyang", "Europe/Istanbul", "Africa/Casablanca", "Europe/Dublin", "America/Caracas", "Australia/Lord_Howe"]
    rows = [(z, dt.datetime(2015, 1, 1) + dt.timedelta(hours=37 * i)) for z in zones for i in range(800)]
    df = spark.createDataFrame(rows, "zone string, t timestamp").withColumn("year", F.year("t"))
    got = df.join(daylight_rules(df, 2014, 2019), ["zone", "year"]).select("zone", "t", is_daylight("t").alias("dst")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.dst == bool(r.t.replace(tzinfo=dt.timezone.utc).astimezone(zoneinfo.ZoneInfo(r.zone)).dst()), r


def test_graphs_are_edited_by_path(spark):
    """Made-up secrets: equal keys and values elsewhere in the node stay."""
    from voxframe.operators import graphs as G

    node = {"id": "1", "type": "qa", "qa_api_key": "abcdefgh", "data": {
        "qa_api_key": "abcdefgh", "name": "abcdefgh", "more": {"qa_api_key": "abcdefgh"}, "invalid": True}}
    graph = {"nodes": [node, {"id": "2", "type": "other", "data": {"x": None}}, "odd"], "edges": [{"source": "1", "target": "2", "data": {"label": "l", "hover": 1.5}}],
             "viewport": {"zoom": 1}}
    broken = {"nodes": [{"id": "1", "data": {"prompt": "{{ one } {{two}} {{three|x}}"}}], "edges": [{"source": "1", "target": "1"}]}
    df = spark.createDataFrame([(1, 1, json.dumps(graph)), (2, 1, None), (3, 1, json.dumps(broken))], "id long, workflow_id long, workflow_json string")
    masked = {r.definition_id: r for r in G.mask_secrets(df).collect()}
    want = json.loads(json.dumps(graph))
    want["nodes"][0]["data"]["qa_api_key"] = "****efgh"
    assert json.loads(masked[1].masked_json) == want and masked[1].masked == 1 and masked[2].masked_json is None
    clean = {r.definition_id: r for r in G.sanitize_definitions(df).collect()}
    want = json.loads(json.dumps(graph))
    want["nodes"][0]["data"] = {k: v for k, v in node["data"].items() if k in ("qa_api_key", "name")}
    del want["edges"][0]["data"]["hover"]
    assert json.loads(clean[1].workflow_json) == want and clean[1].dropped == 3
    assert {r.variable for r in G.required_variables(df).collect()} == {"two"}
    assert "source_id_missing" not in {r.reason for r in G.audit_workflow_graphs(df.where("id = 3")).collect()}
