"""Coercion, enrichment, trigger reconciliation and event parsing on small made-up rows."""

from __future__ import annotations

from voxframe.operators import conversions as CV


def test_coerce_types_and_errors(spark):
    df = spark.createDataFrame([(1, {"n": " 42 ", "b": "Yes", "s": "x"}), (2, {"n": "4.5", "b": "maybe", "s": " "})],
                               "id int, vals map<string,string>")
    spec = {"n": ("number", False), "b": ("boolean", False), "s": ("string", True)}
    got = {(r.id, r.name): (r.number_value, r.integer_value, r.boolean_value, r.error)
           for r in CV.coerce_variables(df, ["id"], "vals", spec).collect()}
    assert got[(1, "n")] == (42.0, 42, None, None)
    assert got[(2, "n")] == (4.5, None, None, None)
    assert got[(1, "b")][2] is True and got[(2, "b")][3] == "not a boolean: maybe"
    assert got[(2, "s")][3] == "required value is empty"


def test_enrich_overwrites_and_misses_add_nothing(spark):
    contacts = spark.createDataFrame([(1, 9, "+1", {"a": "old", "b": "keep"}), (2, 9, "+2", {"a": "x"})],
                                     "queued_run_id long, workflow_id long, phone_number string, context map<string,string>")
    lookups = spark.createDataFrame([(9, "+1", '{"call_inbound": {"dynamic_variables": {"a": "new", "c": 3}}}')],
                                    "workflow_id long, phone_number string, response string")
    got = {r.queued_run_id: dict(r.context) for r in CV.enrich_contacts(contacts, lookups).collect()}
    assert got == {1: {"a": "new", "b": "keep", "c": "3"}, 2: {"a": "x"}}


def test_reconcile_actions(spark):
    wanted = spark.createDataFrame([(1, "p1"), (1, "p2"), (1, "p3"), (2, "taken")], "workflow_id long, trigger_path string")
    existing = spark.createDataFrame(
        [(1, "p1", "active"), (1, "p3", "archived"), (1, "old", "active"), (3, "taken", "active")],
        "workflow_id long, trigger_path string, state string")
    got = sorted((r.workflow_id, r.trigger_path, r.action) for r in CV.reconcile_triggers(wanted, existing).collect())
    assert got == [(1, "old", "archive"), (1, "p2", "add"), (1, "p3", "reactivate"), (2, "taken", "conflict")]


def test_event_parsing_sets_aside_bad_messages(spark):
    msgs = spark.createDataFrame(
        [('{"type": "retry_scheduled", "campaign_id": 4, "queued_run_id": 7, "reason": "busy"}',),
         ('{"type": "campaign_failed", "campaign_id": ',), ('{"type": "nope", "campaign_id": 1}',),
         ('{"type": "batch_failed"}',)], "message string")
    good, bad = CV.parse_campaign_events(msgs)
    g = good.collect()
    assert [(r.type, r.campaign_id, r.queued_run_id, r.reason) for r in g] == [("retry_scheduled", 4, "7", "busy")]
    assert sorted(r.reason for r in bad.collect()) == ["no_campaign", "unknown_type", "unparsable"]
