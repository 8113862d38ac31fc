"""Model-backed jobs with made-up models: answers parsed, failures kept per row."""

from __future__ import annotations

import json

from voxframe.operators import qa
from voxframe.operators.events import conversation_lines
from voxframe.sources import load_tables


def test_scores_parse_and_failures_stay_local(spark, sf_dir):
    t = load_tables(spark, sf_dir)

    def flaky(prompt: str) -> str:
        if "n1" in prompt or len(prompt) % 7 == 0:
            raise RuntimeError("model unavailable")
        return "Sure! ```json\n" + json.dumps({"tags": ["ok"], "score": 7, "sentiment": "positive", "summary": "fine"}) + "\n```"

    rows = qa.score_call_quality(t.runs, t.run_logs, flaky).collect()
    assert rows
    for r in rows:
        if r.error:
            assert r.tags == [] and r.score is None
        else:
            assert r.tags == ["ok"] and r.score == 7.0 and r.sentiment == "positive"
    assert any(r.error for r in rows) and any(not r.error for r in rows)


def test_later_extractions_overwrite_earlier(spark, sf_dir):
    t = load_tables(spark, sf_dir)

    def model(prompt: str) -> str:
        n = prompt.count("\n")
        return json.dumps({"topic": f"lines-{n}", "ignored": 1})

    rows = qa.extract_variables(t.run_logs, {"topic": "t"}, model).collect()
    assert rows and all(set(r.variables) <= {"topic"} for r in rows)
    # Each call sees the history so far, so the last call's answer (the most
    # lines) must win over the earlier ones.
    lines = {r.run_id: r["count"] for r in conversation_lines(t.run_logs).groupBy("run_id").count().collect()}
    multi = [r for r in rows if r.calls > 1]
    assert multi
    for r in multi:
        # The prompt template adds three line breaks around a history of n lines (n - 1 breaks).
        assert int(r.variables["topic"].split("-")[1]) == lines[r.run_id] + 2
