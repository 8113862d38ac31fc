"""Windowed call counts against plain counting; all calls are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np

from voxframe.operators import campaigns as K

BASE = dt.datetime(2026, 1, 1, 0, 50)


def test_failure_rate_counts_each_campaigns_own_window(spark):
    """Widths from a second to two hours, equal times, and times on the edges of a window and of an hour."""
    r = np.random.default_rng(1)
    widths = {1: 1, 2: 120, 3: 7200, 4: 600}
    rows = [(int(c), i, BASE + dt.timedelta(seconds=int(s)), str(r.choice(["failed", "error", "busy", "completed"])))
            for i, (c, s) in enumerate(zip(r.integers(1, 5, 400), r.integers(0, 9000, 400) // 60 * 60))] + [(1, 999, None, "failed")]
    outcomes = spark.createDataFrame(rows, "campaign_id long, run_id long, outcome_at timestamp, status string")
    settings = spark.createDataFrame([(c, 0.5, w, 2) for c, w in widths.items()], "campaign_id long, threshold double, window_s long, min_calls long")
    got = {x.run_id: (x.calls, x.failures, x.tripped) for x in K.failure_rate_from(outcomes, settings).collect()}
    assert len(got) == 400
    for c, i, t, _ in rows[:-1]:
        inside = [st for d, _, u, st in rows if d == c and u is not None and t - dt.timedelta(seconds=widths[c]) < u <= t]
        failures = sum(st in ("failed", "error") for st in inside)
        assert got[i] == (len(inside), failures, len(inside) >= 2 and failures / len(inside) >= 0.5)


def test_a_call_that_ends_before_it_starts_hides_no_other(spark):
    schema = "run_id long, log string, seq long, type string, payload string, timestamp string"
    runs = spark.createDataFrame([(i, 7, BASE + dt.timedelta(seconds=s)) for i, s in ((1, 0), (2, 60), (3, 90))],
                                 "id long, campaign_id long, created_at timestamp")
    ended = (BASE + dt.timedelta(seconds=30)).isoformat() + "Z"  # half a minute before the second call starts
    logs = spark.createDataFrame([(2, "telephony_status_callbacks", 1, None, f'{{"status": "completed", "timestamp": "{ended}"}}', None)], schema)
    campaigns = spark.createDataFrame([(7, 1, "{}")], "id long, organization_id long, orchestrator_metadata string")
    organizations = spark.createDataFrame([(1, 2)], "id long, concurrent_call_limit int")
    got = {r.run_id: r.active for r in K.concurrency_audit(runs, logs, campaigns, organizations).collect()}
    assert got == {1: 1, 2: 2, 3: 2}
