"""Repair of damaged conversations by the cheapest edits that restore turns of user and assistant.

A repaired conversation is empty, or an optional system message and then one
or more pairs of a user's and an assistant's message.  Rows are dealt by
conversation and sorted by turn, so each conversation streams through one task.
The task carries the costs of the four places that a repair can be at (nothing
kept yet, after the system message, after a user, after an assistant) from one
Arrow batch to the next.  Only one small number a turn is kept for going back
over the choices.  Those numbers and the rows of a conversation that spans
batches move to an unnamed file of the task once they are many, as Spark's own
sorts do, so a conversation's length is not bounded by memory.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_WANTED = {_START: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_ROLES = {"u": "user", "a": "assistant"}
_IN_MEMORY = 1 << 24  # bytes that a conversation across batches may hold before it moves to a file


@dataclass(frozen=True)
class Costs:
    """Whole numbers: what each edit costs, and what a truncated message costs that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Repairs:
    """The cheapest edits so far for every place a repair can be at, as a table of steps.

    Costs count from the cheapest place, so few different situations occur and
    each turn is one look-up.  Of equally cheap edits the ASCII-least stay: a
    situation lists its places in the order of their edits so far.
    """

    def __init__(self, costs: Costs):
        self.costs = costs
        self.situations: dict[tuple, int] = {((_START, 0),): 0}
        self.listed = [((_START, 0),)]
        self.steps: dict[tuple[int, int], int] = {}
        self.next: list[int] = []
        self.back: list[dict[int, tuple[int, int]]] = []  # place -> the place before and the edit

    def _edits(self, place: int, initial: str, must_go: bool, cut: bool) -> Iterator[tuple[tuple[str, str], int, int]]:
        """Codes of the possible edits, place after and cost; an insertion comes before the row that it makes room for."""
        c, stays = self.costs, self.costs.truncated if cut else 0
        yield ("D", "u"), place, c.delete
        if must_go:
            return
        for before, at, paid in ("", place, 0), ("I", _AFTER[place, _WANTED[place]], c.insert):
            if (at, initial) in _AFTER:
                yield (before + "K", _WANTED[at]), _AFTER[at, initial], paid + stays
            yield (before + "R", _WANTED[at]), _AFTER[at, _WANTED[at]], paid + c.rerole + stays

    def step(self, situation: int, kind: int) -> int:
        """The number of the step that a row of ``kind`` makes from a situation."""
        if (situation, kind) in self.steps:
            return self.steps[situation, kind]
        initial, fault = "suao"[kind // 3], kind % 3
        best: dict[int, tuple] = {}
        for order, (place, so_far) in enumerate(self.listed[situation]):
            for edit, at, cost in self._edits(place, initial, fault == 1, fault == 2):
                best[at] = min(best.get(at, (float("inf"),)), (so_far + cost, order, edit, place))
        least = min(b[0] for b in best.values())
        # A place this much dearer can't win: the cheapest place can be edited into any other.
        worth = {at: b for at, b in best.items() if b[0] - least <= self.costs.delete + 2 * self.costs.insert}
        after = tuple((at, worth[at][0] - least) for at in sorted(worth, key=lambda at: worth[at][1:3]))
        if after not in self.situations:
            self.situations[after] = len(self.listed)
            self.listed.append(after)
        self.next.append(self.situations[after])
        self.back.append({at: (place, CODES.index(edit)) for at, (_, _, edit, place) in worth.items()})
        self.steps[situation, kind] = len(self.next) - 1
        return len(self.next) - 1

    def end(self, situation: int) -> tuple[int, int]:
        """Where the cheapest whole repair ends, and how many rows it then appends."""
        missing = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
        _, _, place = min((cost + missing[at] * self.costs.insert, order, at) for order, (at, cost) in enumerate(self.listed[situation]))
        return place, missing[place]


# What can happen to a row, with the role that the repair wants where the row stands.
CODES = [(edit, wanted) for edit in ("D", "K", "R", "IK", "IR") for wanted in "ua"]
_EDIT = np.array([edit[-1] for edit, _ in CODES])
_BEFORE = np.array([edit[0] == "I" for edit, _ in CODES])
_WANTED_ROLE = np.array([_ROLES[wanted] for _, wanted in CODES])
_OTHER_ROLE = np.array([_ROLES["a" if wanted == "u" else "u"] for _, wanted in CODES])


def _forward(repairs: Repairs, kinds: np.ndarray, situation: int = 0) -> tuple[np.ndarray, int]:
    """The step of each row, and the situation after them."""
    steps, known = np.empty(len(kinds), dtype="<u2"), repairs.steps
    for i, kind in enumerate(kinds.tolist()):
        found = known.get((situation, kind))
        steps[i] = found = repairs.step(situation, kind) if found is None else found
        situation = repairs.next[found]
    return steps, situation


def _backward(repairs: Repairs, steps: np.ndarray, place: int) -> tuple[np.ndarray, int]:
    """The edit of each row, from the place where the repair ends back to where it begins."""
    codes = np.empty(len(steps), dtype="<u2")
    for i, step in zip(range(len(steps) - 1, -1, -1), steps[::-1].tolist()):
        place, codes[i] = repairs.back[step][place]
    return codes, place


class _Unfinished:
    """The rows and steps of a conversation that may go on in the next batch."""

    def __init__(self) -> None:
        self.rows, self.steps = (tempfile.SpooledTemporaryFile(_IN_MEMORY) for _ in range(2))
        self.writer, self.situation = None, 0

    def add(self, rows: pa.RecordBatch, repairs: Repairs) -> None:
        if self.writer is None:
            self.writer = pa.ipc.new_stream(self.rows, rows.schema)
        self.writer.write_batch(rows)
        steps, self.situation = _forward(repairs, rows.column("kind").to_numpy(), self.situation)
        self.steps.write(steps.tobytes())

    def finish(self, repairs: Repairs) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """The conversation's rows in order, each with its edit and the number of rows appended after it."""
        self.writer.close()
        place, appended = repairs.end(self.situation)
        size, part = self.steps.tell(), 1 << 20
        for at in range((size - 1) // part * part, -1, -part):  # the edits take the place of the steps
            self.steps.seek(at)
            codes, place = _backward(repairs, np.frombuffer(self.steps.read(part), dtype="<u2"), place)
            self.steps.seek(at)
            self.steps.write(codes.tobytes())
        self.rows.seek(0)
        self.steps.seek(0)
        done = 0
        with pa.ipc.open_stream(self.rows) as stream:
            for rows in stream:
                codes = np.frombuffer(self.steps.read(2 * rows.num_rows), dtype="<u2")
                done += rows.num_rows
                after = np.zeros(rows.num_rows, dtype=np.int64)
                after[-1] = appended if 2 * done == size else 0
                yield rows, codes, after
        self.rows.close()
        self.steps.close()


def _edited(rows: pa.RecordBatch, codes: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
    """The rows with their edits, and inserted rows at their places."""
    before = _BEFORE[codes].astype(np.int64)
    counts = 1 + before + after
    source = np.repeat(np.arange(rows.num_rows), counts)
    place = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) - before[source]
    own, code = place == 0, codes[source]
    edit = np.where(own, _EDIT[code], "I")
    # Before a row stands the role that the row doesn't want; the last inserted row is an assistant's.
    inserted = np.where(place < 0, _OTHER_ROLE[code], np.where(place == after[source], "assistant", "user"))
    taken = rows.take(pa.array(source))
    keep = pa.array(own)
    role = pc.if_else(pa.array(own & (edit != "R")), taken.column("role"),
                      pa.array(np.where(own, _WANTED_ROLE[code], inserted)).cast(pa.string()))
    nothing = pa.scalar(None, pa.string())
    return pa.RecordBatch.from_arrays(
        [taken.column("conversation"), pc.if_else(keep, taken.column("turn"), pa.scalar(None, pa.int64())),
         pa.array(edit).cast(pa.string()), role, pc.if_else(keep, taken.column("text"), ""),
         pc.if_else(keep, taken.column("fault"), nothing), pc.if_else(keep, taken.column("illegal"), False)],
        ["conversation", "turn", "edit", "role", "text", "fault", "illegal"])


def _conversations(rows: pa.RecordBatch, before: object) -> tuple[np.ndarray, bool]:
    """Where each conversation of a batch begins, and whether the first goes on from the batch before."""
    ids = rows.column("conversation")
    shifted, rest = ids.slice(0, len(ids) - 1), ids.slice(1)
    same = pc.or_(pc.fill_null(pc.equal(shifted, rest), False), pc.and_(pc.is_null(shifted), pc.is_null(rest)))
    starts = np.concatenate(([0], 1 + np.flatnonzero(~same.to_numpy(zero_copy_only=False))))
    return starts, before == (ids[0].as_py(),)


def faults(conversation: str | Column, turn: str | Column, role: str | Column, text: str | Column) -> tuple[Column, Column]:
    """A row's first fault, and whether its role may not follow the role before.

    A blank message holds white space only.  A duplicate repeats role and text of an
    earlier row.  A truncated message doesn't end with ``.``, ``!`` or ``?``.
    """
    stripped = F.rtrim(text, F.lit(SPACE))
    seen = Window.partitionBy(conversation, role, F.sha2(text, 256)).orderBy(F.asc_nulls_first(turn))
    ordered = Window.partitionBy(conversation).orderBy(F.asc_nulls_first(turn), role, text)
    fault = (F.when(stripped == "", BLANK).when(F.row_number().over(seen) > 1, DUPLICATE)
             .when(~F.substring(stripped, -1, 1).isin(".", "!", "?"), TRUNCATED))
    pair = F.concat(F.substring(F.lag(role).over(ordered), 1, 1), F.substring(role, 1, 1))
    return fault, F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))


def repair(rows: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
           text_column: str = "text", costs: Costs = Costs()) -> DataFrame:
    """The cheapest edits that repair each conversation, one row an edit, in order within each partition.

    Columns: ``conversation``, ``turn`` (null for an inserted row), ``edit`` (``K`` keeps a
    row, ``R`` gives it the other role, ``D`` deletes it, ``I`` inserts one), ``role`` and
    ``text`` after the edit, the row's ``fault`` and whether its role was ``illegal`` after
    the row before.  Blank and duplicate rows are always deleted.

    Rows go by turn, null turns first; rows of one turn go by role and text.  Null
    roles and texts count as empty, and a null id is a conversation of its own.
    Other columns are left out.  No rows give no edits.
    """
    given = rows.select(
        F.col(conversation_column).alias("conversation"), F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    fault, illegal = faults("conversation", "turn", "role", "text")
    initial = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    kind = (F.when((initial == 0) | (F.col("role") == ""), 9).otherwise((initial - 1) * 3)
            + F.when(F.col("fault").isin(BLANK, DUPLICATE), 1).when(F.col("fault") == TRUNCATED, 2).otherwise(0))
    # One shuffle by conversation serves both windows; the second leaves each conversation's rows in order.
    dealt = (given.repartition("conversation").withColumn("fault", fault).withColumn("illegal", illegal)
             .withColumn("kind", kind.cast("int")).sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text"))

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairs, going, before = Repairs(costs), None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            starts, goes_on = _conversations(batch, before)
            before = (batch.column("conversation")[-1].as_py(),)
            bounds = np.append(starts, batch.num_rows)
            if goes_on:
                going.add(batch.slice(0, bounds[1]), repairs)
                bounds = bounds[1:]
                if len(bounds) == 1:
                    continue
            if going is not None:
                yield from (_edited(*part) for part in going.finish(repairs))
            whole = batch.slice(bounds[0], bounds[-2] - bounds[0])
            if whole.num_rows:
                kinds, codes, after = whole.column("kind").to_numpy(), [], np.zeros(whole.num_rows, dtype=np.int64)
                inner = bounds[:-1] - bounds[0]
                for a, b in zip(inner, inner[1:]):
                    steps, situation = _forward(repairs, kinds[a:b])
                    place, after[b - 1] = repairs.end(situation)
                    codes.append(_backward(repairs, steps, place)[0])
                yield _edited(whole, np.concatenate(codes), after)
            going = _Unfinished()
            going.add(batch.slice(bounds[-2]), repairs)
        if going is not None:
            yield from (_edited(*part) for part in going.finish(repairs))

    kept = given.schema["conversation"].dataType.simpleString()
    return dealt.mapInArrow(
        edits, f"conversation {kept}, turn long, edit string, role string, text string, fault string, illegal boolean")


def report(edits: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row a conversation from the edits of :func:`repair`, which must come straight from there.

    Columns: ``conversation``; ``gaps``, the turn numbers missing between the first and the
    last (null turns don't count); the number of ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` rows; the edits' ``cost``; ``audit``, the edits in order; ``repaired_sha256``,
    the digest of the repaired lines ``role:text``.  A conversation's rows are folded as they
    pass, so only its audit grows with it.
    """
    price = {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, before, own = [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            starts, goes_on = _conversations(batch, before)
            before = (batch.column("conversation")[-1].as_py(),)
            ids = batch.column("conversation").take(pa.array(starts)).to_pylist()
            edit, turn, fault = (batch.column(c).to_pylist() for c in ("edit", "turn", "fault"))
            illegal = np.cumsum(np.append(0, batch.column("illegal").to_numpy(zero_copy_only=False)))
            lines = pc.binary_join_element_wise(batch.column("role"), batch.column("text"), ":").to_pylist()
            for i, (a, b) in enumerate(zip(starts, np.append(starts[1:], batch.num_rows))):
                if i or not goes_on:
                    if own is not None:
                        out.append(own.row())
                    own = _Report(ids[i])
                own.add(edit[a:b], turn[a:b], fault[a:b], int(illegal[b] - illegal[a]), lines[a:b], price, costs.truncated)
            schema = pa.schema([batch.schema.field("conversation"), *((n, pa.int64()) for n in numbers),
                                ("audit", pa.string()), ("repaired_sha256", pa.string())])
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
        if own is not None:
            yield pa.RecordBatch.from_pylist([own.row()], schema)

    numbers = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    kept = edits.schema["conversation"].dataType.simpleString()
    return edits.mapInArrow(fold, f"conversation {kept}, " + ", ".join(f"{n} long" for n in numbers)
                            + ", audit string, repaired_sha256 string")


class _Report:
    """Running figures of one conversation."""

    def __init__(self, name: object):
        self.name, self.first, self.last, self.turns = name, None, None, 0
        self.counts = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal = self.cost = self.lines = 0
        self.audit: list[str] = []
        self.digest = hashlib.sha256()

    def add(self, edit: list, turn: list, fault: list, illegal: int, lines: list, price: dict, stays: int) -> None:
        for t in turn:
            if t is not None and t != self.last:
                self.first, self.last, self.turns = t if self.first is None else self.first, t, self.turns + 1
        for e, f in zip(edit, fault):
            self.cost += price[e]
            if f is not None:
                self.counts[f] += 1
                self.cost += stays if f == TRUNCATED and e != "D" else 0
        self.illegal += illegal
        self.audit.append("".join(edit))
        kept = [line for line, e in zip(lines, edit) if e != "D"]
        if kept:
            self.digest.update(("\n" * (self.lines > 0) + "\n".join(kept)).encode())
            self.lines += len(kept)

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conversation": self.name, "gaps": gaps, **self.counts, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}
