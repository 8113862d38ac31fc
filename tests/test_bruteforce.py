"""Jobs without a reference query, checked against straightforward Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import zoneinfo

import pytest

from voxframe.operators import events as E
from voxframe.operators import graphs as G
from voxframe.operators import reports as P
from voxframe.sources import load_tables


def _iso(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?", t):
        return None
    t = t.replace(" ", "T").replace("Z", "+00:00")
    v = dt.datetime.fromisoformat(t)
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)


def _feedback_runs(spark, sf_dir):
    rows = load_tables(spark, sf_dir).run_logs.where("log = 'realtime_feedback_events'").collect()
    seen, runs = set(), {}
    for r in rows:
        if (r.run_id, r.seq) in seen:
            continue
        seen.add((r.run_id, r.seq))
        p = json.loads(r.payload)
        t = _iso(p.get("timestamp") if isinstance(p.get("timestamp"), str) else None) or _iso(r.timestamp)
        runs.setdefault(r.run_id, []).append((r.seq, r.type, r.turn, p, t))
    for v in runs.values():
        turn = 0  # an event without a turn belongs to the last one before it in the log
        v.sort(key=lambda e: e[0])
        for i, (seq, typ, own, p, t) in enumerate(v):
            turn = turn if own is None else own
            v[i] = (seq, typ, turn, p, t)
        v.sort(key=lambda e: (e[4] is None, e[4] or dt.datetime.min.replace(tzinfo=dt.timezone.utc), e[0]))
    return runs


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_timeline_matches_a_sequential_scan(spark, sf_dir, tables):
    sf_dir = os.path.join(os.path.dirname(sf_dir), tables)
    if not os.path.exists(sf_dir):
        pytest.skip("no such tables here")
    want = {}
    for run_id, evs in _feedback_runs(spark, sf_dir).items():
        items, pending, last_bot_turn, open_bot, started = [], None, None, False, set()
        for seq, typ, turn, p, _ in evs:
            if typ == "rtf-ttfb-metric":
                if p.get("ttfb_seconds") is not None:
                    pending = round(p["ttfb_seconds"] * 1000)
                continue
            if typ == "rtf-bot-text":
                if open_bot and turn == last_bot_turn:
                    items[-1][2] = items[-1][2] + " " + (p.get("text") or "")
                    continue
                items.append(["assistant", len(items) + 1, p.get("text") or "", pending])
                pending, open_bot, last_bot_turn = None, True, turn
                continue
            open_bot = False
            if typ == "rtf-user-transcription" and p.get("final") is True:
                items.append(["user", len(items) + 1, p.get("text"), None])
            elif typ == "rtf-function-call-start" or typ == "rtf-function-call-end" and p.get("tool_call_id") not in started:
                items.append(["tool", len(items) + 1, p.get("function_name") or "tool", pending])
                pending = None
            if typ == "rtf-function-call-start" and p.get("tool_call_id"):
                started.add(p["tool_call_id"])
        for kind, no, text, ttfb in items:
            want[(run_id, no)] = (kind, text, ttfb)
    got = {(r.run_id, r.item_no): (r.kind, r.text, r.ttfb_ms)
           for r in E.conversation_timeline(load_tables(spark, sf_dir).run_logs).collect()}
    assert got == want


def test_local_times_match_zoneinfo(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    rows = P.local_call_times(t.runs, t.workflows, t.organizations).collect()
    zones = {r.id: r.timezone for r in t.organizations.collect()}
    owner = {r.id: r.organization_id for r in t.workflows.collect()}
    created = {r.id: (r.created_at, r.workflow_id) for r in t.runs.collect()}
    valid = zoneinfo.available_timezones()
    assert rows
    for r in rows:
        ts, wf = created[r.run_id]
        name = zones.get(owner[wf])
        zone = name if name in valid else "UTC"
        local = ts.replace(tzinfo=dt.timezone.utc).astimezone(zoneinfo.ZoneInfo(zone))
        assert r.zone == zone and r.local_time == local.replace(tzinfo=None)
        assert r.is_dst == bool(local.dst())
        off = int(local.utcoffset().total_seconds())
        h, m = divmod(abs(off) // 60, 60)
        assert r.offset == ("-" if off < 0 else "+") + f"{h}h" + (f"{m}m" if m else "")


def test_masking_changes_only_secret_values(spark, sf_dir):
    defs = load_tables(spark, sf_dir).definitions
    original = {r.id: r.workflow_json for r in defs.collect()}
    for r in G.mask_secrets(defs).collect():
        try:
            before = json.loads(original[r.definition_id])
        except (ValueError, TypeError):
            continue
        after = json.loads(r.masked_json)
        changed = 0
        for n in before.get("nodes", []):
            for key in {"qa": ["qa_api_key"], "webhook": ["secret_token"]}.get(n.get("type"), []):
                v = (n.get("data") or {}).get(key)
                if isinstance(v, str) and v:
                    n["data"][key] = "*" * max(len(v) - 4, 0) + v[-4:] if len(v) > 4 else "*" * len(v)
                    changed += 1
        assert after == before and r.masked == changed


def test_sanitizing_drops_only_unknown_data_keys(spark, sf_dir):
    defs = load_tables(spark, sf_dir).definitions
    original, rows = {r.id: r.workflow_json for r in defs.collect()}, G.sanitize_definitions(defs).collect()
    assert len(rows) == len(original)
    for r in rows:
        try:
            graph = json.loads(original[r.definition_id])
        except (ValueError, TypeError):
            assert r.workflow_json is None
            continue
        dropped = 0
        for part in ("nodes", "edges"):
            for element in graph.get(part) or []:
                known = G.ALLOWED_EDGE_KEYS if part == "edges" else G.ALLOWED_NODE_KEYS.get(element.get("type"))
                for key in [k for k in element.get("data") or {} if known is not None and k not in known]:
                    del element["data"][key]
                    dropped += 1
        assert json.loads(r.workflow_json) == graph and r.dropped == dropped


def _normalize(raw: str):
    s = raw.strip()
    scheme, _, rest = s.partition(":")
    if scheme.lower() in ("sip", "sips") and rest is not s and ":" in s:
        user, at, host = rest.rpartition("@") if rest.count("@") == 1 else ("", "", rest)
        default = {"sip": ":5060", "sips": ":5061"}[scheme.lower()]
        place, mark, options = host.lower().partition(";")
        return f"{scheme.lower()}:{user}{at}{place.removesuffix(default)}{mark}{options}", "sip_uri"
    digits = "".join(c for c in s if not c.isspace() and c not in "-()").removeprefix("+")
    if digits.isdecimal() and 8 <= len(digits) <= 15:
        return "+" + digits, "pstn"
    return s.lower(), "sip_extension"


def test_phone_normalization_edge_cases(spark):
    from pyspark.sql import functions as F

    from voxframe.functions.phones import normalize_address

    raws = [" +1 (555) 010-2030 ", "sip:Alice@EXAMPLE.com:5060;Transport=UDP", "sips:bob@host:5061", "1234", "Ext. 12",
            "sip:host.example", "\t+44 7700 900000\n", "  "]
    df = spark.createDataFrame([(x,) for x in raws], "raw string")
    canonical, kind = normalize_address(F.col("raw"))
    got = {r.raw: (r.c, r.k) for r in df.select("raw", canonical.alias("c"), kind.alias("k")).collect()}
    assert got == {x: _normalize(x) for x in raws}
    assert got["sip:Alice@EXAMPLE.com:5060;Transport=UDP"] == ("sip:Alice@example.com;transport=udp", "sip_uri")
    dialled, _ = normalize_address(F.col("raw"), "44")
    numbers = spark.createDataFrame([("07700 900000",), ("447700900000",), ("7700900000",)], "raw string")
    assert {r.c for r in numbers.select(dialled.alias("c")).collect()} == {"+447700900000"}


def test_run_report_columns_follow_first_seen_variable_keys(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    report = P.export_run_report(t.runs, t.workflows, workflow_id=1, base_url="https://x.invalid")
    runs = [r for r in t.runs.collect() if r.workflow_id == 1 and r.state == "completed"]
    runs.sort(key=lambda r: (r.created_at, r.id))
    first_seen: dict[str, tuple] = {}
    for r in runs:
        for k in (json.loads(r.gathered_context).get("extracted_variables") or {}):
            first_seen.setdefault(k, (r.created_at, k))
            first_seen[k] = min(first_seen[k], (r.created_at, k))
    keys = [k for k, _ in sorted(first_seen.items(), key=lambda kv: kv[1])]
    assert report.columns[8:-3] == keys
    rows = report.collect()
    assert len(rows) == len(runs) and [int(r.run_id) for r in rows] == [r.id for r in sorted(runs, key=lambda r: (r.created_at, r.id), reverse=True)]
    by_id = {r.id: r for r in runs}
    for row in rows:
        src = by_id[int(row.run_id)]
        g = json.loads(src.gathered_context)
        assert row.tags == ", ".join(g.get("call_tags") or [])
        assert (row.recording_url == "") == (not src.public_access_token)


def test_blank_header_cells_keep_the_columns_after_them(spark, tmp_path):
    from voxframe.sources.files import read_contacts

    (tmp_path / "contacts.csv").write_text("phone_number,,first_name\n+15550100,x,Ada\n")
    assert [r.cells for r in read_contacts(spark, str(tmp_path)).orderBy("line_no").collect()] == [
        ["phone_number", "", "first_name"], ["+15550100", "x", "Ada"]]
