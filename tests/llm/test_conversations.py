"""Conversation repair against a search over all edits; all conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from functools import cache

import numpy as np
import pytest

from voxframe.llm import conversations
from voxframe.llm.conversations import Costs

SCHEMA = "conv_id long, turn long, role string, text string, edit string"  # the last clashes with a result's name


def cheapest(rows: list[tuple[str, str]], costs: Costs) -> tuple[int, str, list[str]]:
    """Cost, audit and lines of the best repair, by trying every edit of every row."""
    def fault(i: int) -> str | None:
        role, text = rows[i]
        words = text.strip(" \t\n\x0b\f\r")
        return "blank" if not words else "duplicate" if rows[i] in rows[:i] else "truncated" if words[-1] not in ".!?" else None

    @cache
    def best(i: int, roles: str) -> tuple:
        """``roles``: the last initial kept, with an ``s`` only if nothing else came before."""
        options = [(0, "", ())] if i == len(rows) and roles in ("", "a") else []
        wanted = "a" if roles == "u" else "u"
        name = {"u": "user", "a": "assistant"}[wanted]
        if i < len(rows):
            role, text = rows[i]
            c, a, lines = best(i + 1, roles)
            options.append((c + costs.delete, "D" + a, lines))
            stays = costs.truncated if fault(i) == "truncated" else 0
            if fault(i) not in ("blank", "duplicate"):
                if role[:1] == wanted or role[:1] == "s" and roles == "":
                    c, a, lines = best(i + 1, role[:1])
                    options.append((c + stays, "K" + a, (f"{role}:{text}", *lines)))
                c, a, lines = best(i + 1, wanted)
                options.append((c + stays + costs.rerole, "R" + a, (f"{name}:{text}", *lines)))
        if inserts[0] < 3:
            inserts[0] += 1
            c, a, lines = best.__wrapped__(i, wanted)
            inserts[0] -= 1
            options.append((c + costs.insert, "I" + a, (f"{name}:", *lines)))
        return min(options, default=(10**9, "", ()))

    inserts = [0]
    return best(0, "")


def make(seed: int, n: int) -> list[tuple[str, str]]:
    r = np.random.default_rng(seed)
    roles = ["system", "user", "assistant", "tool", ""]
    texts = ["Yes.", "No!", "well", " \n", "Then go? ", "and", "So it is.", "Fine."]
    return [(roles[r.choice(5, p=[0.15, 0.35, 0.35, 0.1, 0.05])], texts[r.integers(8)] + str(r.integers(3)) * int(r.integers(2)) + "." * int(r.integers(2)))
            for _ in range(n)]


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=9, insert=2, truncated=1)])
def test_repairs_are_the_cheapest(spark, costs):
    """Also with insertions cheaper than deletions, and with Arrow batches that cut conversations."""
    given = {i: make(i, i % 9) for i in range(150)} | {200: make(200, 60)}
    rows = [(i, t, *row, "x") for i, conv in given.items() for t, row in enumerate(conv)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        edits = conversations.repair(spark.createDataFrame(rows, SCHEMA), costs=costs)
        found = {r.conversation: r for r in conversations.report(edits, costs).collect()}
        steps = edits.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(found) == {i for i, conv in given.items() if conv}
    for i, r in found.items():
        cost, audit, lines = cheapest(given[i], costs)
        assert (r.cost, r.audit) == (cost, audit), (i, given[i])
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        roles = "".join(s.role[0] for s in steps if s.conversation == i and s.edit != "D")
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_conversations_longer_than_memory(spark, monkeypatch):
    """A conversation that moves to files gives the same edits."""
    conv = make(5, 3000)
    rows = spark.createDataFrame([(1, t, *row, "x") for t, row in enumerate(conv)], SCHEMA)
    whole = conversations.report(conversations.repair(rows)).collect()
    repairs = conversations.Repairs(Costs())
    monkeypatch.setattr(conversations, "_IN_MEMORY", 64)
    going = conversations._Unfinished()
    fault, _ = conversations.faults("conv_id", "turn", "role", "text")
    kinds = rows.withColumn("fault", fault).orderBy("turn").collect()
    import pyarrow as pa
    code = [3 * "sua".index(r.role[0]) if r.role[:1] in ("s", "u", "a") else 9 for r in kinds]
    code = [c + {"blank": 1, "duplicate": 1, "truncated": 2, None: 0}[r.fault] for c, r in zip(code, kinds)]
    for at in range(0, 3000, 700):
        going.add(pa.record_batch({"kind": pa.array(code[at : at + 700], pa.int32())}), repairs)
    edits = "".join(conversations.CODES[c][0] for _, codes, _ in going.finish(repairs) for c in codes)
    assert edits == whole[0].audit and len(edits) == 3000


def test_odd_rows(spark):
    """Nulls, repeated turns, gaps and an empty table."""
    rows = [(None, None, None, None, None), (None, 3, "user", "Hm.", None), (1, None, "user", "Hi.", None), (1, 5, "assistant", "Ho.", None),
            (1, 9, "assistant", "Ho.", None), (1, 9, "assistant", "Ho.", None), (2, 4, "user", "long " * 50_000, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.conversation: r[1:7] + (r.audit,) for r in conversations.report(conversations.repair(table)).collect()}
    assert found == {None: (0, 1, 0, 0, 1, 4, "DD"), 1: (3, 0, 2, 0, 2, 4, "KKDD"), 2: (0, 0, 0, 1, 0, 2, "D")}
    assert conversations.report(conversations.repair(table.limit(0))).count() == 0
