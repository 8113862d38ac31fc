"""Credentials in text: fixed patterns, and formats inferred from the credentials they find.

Values that the fixed patterns find are labelled examples.  For each kind, and
for ordinary tokens, the examples form a prefix tree whose statistically
compatible states are merged into a probabilistic automaton.  Any other token
of at least eight characters is then a credential if some kind's automaton
gives it a much higher likelihood than the ordinary one does.
"""

from __future__ import annotations

import heapq
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ORDINARY = ("", "0", "A", "a", "0A", "0a", "Aa", "0Aa")  # by the characters that a token holds
INFERRED = "format"
SPANS = "array<struct<kind:string,start:int,end:int>>"
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_HEX_EVERY_FOURTH = re.compile(r"[0-9a-f]{8}")
_CLASSES = {"0": re.compile(r"[0-9]"), "A": re.compile(r"[A-Z]"), "a": re.compile(r"[a-z]")}
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_=.-]{6,}[A-Za-z0-9+/_=-]")  # dots only within
_CACHED = 64  # longest form whose verdict is remembered


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and credential of every match of the fixed patterns."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)]
    # A run of 32 characters shows as 8 in a row among every fourth character.
    if _HEX_EVERY_FOURTH.search(text[::4]):
        found += [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def other_tokens(text: str, taken: list[tuple]) -> list[tuple[int, int]]:
    """Runs of eight and more credential characters outside ``taken``."""
    found = [m.span() for m in _TOKEN.finditer(text)]
    return [(a, b) for a, b in found if not any(s[1] < b and a < s[2] for s in taken)] if taken else found


def ordinary_kind(token: str) -> str:
    return "".join(name for name, characters in _CLASSES.items() if characters.search(token))


_SHAPES = str.maketrans({c: "0" for c in "0123456789"} | {
    c: ("a" if c in "abcdef" else "z") if c.islower() else ("A" if c in "ABCDEF" else "Z") for c in string.ascii_letters})


def shape(token: str) -> str:
    """Characters by class: 0 digit, a and A hexadecimal letters, z and Z other letters; the rest stay."""
    return token.translate(_SHAPES)


class Automaton:
    """A probabilistic automaton merged from the prefix tree of example strings."""

    END = "\n"

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter] = [Counter()]
        for example in examples:
            state = 0
            for c in example:
                self.count[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                state = self.next[state][c]
            self.count[state][self.END] += 1
        self._bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_all()

    def _compatible(self, a: int, b: int) -> bool:
        """Whether the two states' outgoing shares differ by no more than their counts explain, and so below them."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.count[a].total(), self.count[b].total()
            if not n or not m:
                continue
            most = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.count[a][c] / n - self.count[b][c] / m) > most for c in {*self.count[a], *self.count[b]}):
                return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.count[into] += self.count[state]
            for c, below in self.next[state].items():
                if c in self.next[into]:
                    if self.next[into][c] != below:
                        todo.append((self.next[into][c], below))
                else:
                    self.next[into][c] = below

    def _merge_all(self) -> None:
        settled, fringe = [0], [(0, c) for c in sorted(self.next[0])]
        while fringe:
            parent, c = fringe.pop(0)
            state = self.next[parent][c]
            if state in settled:
                continue
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
                fringe += [(state, d) for d in sorted(self.next[state])]
            else:
                self.next[parent][c] = match
                self._fold(match, state)
                fringe += [(s, d) for s in settled for d in sorted(self.next[s]) if self.next[s][d] not in settled]
        keep = set(settled)
        self.next = [x if i in keep else {} for i, x in enumerate(self.next)]
        self.count = [x if i in keep else Counter() for i, x in enumerate(self.count)]

    def log_likelihood(self, token: str) -> float:
        """Natural log of the token's probability, with half a count more for each of about eight steps from a state."""
        state, total = 0, 0.0
        for c in token + self.END:
            total += math.log((self.count[state][c] + 0.5) / (self.count[state].total() + 4))
            state = self.next[state].get(c, state)
        return total


class FormatModel:
    """The automata of every kind and of ordinary tokens."""

    def __init__(self, examples: dict[str, list[str]], margin: float = 6.0):
        self.margin = margin
        self.ordinary = Automaton([shape(x) for k in ORDINARY for x in examples.get(k, [])])
        self.kinds = [Automaton([shape(x) for x in examples[k]]) for k in KINDS if examples.get(k)]

    def _judge(self, form: str) -> bool:
        best = max((a.log_likelihood(form) for a in self.kinds), default=-math.inf)
        return best > -math.inf and best - self.ordinary.log_likelihood(form) > self.margin

    _judge_often = lru_cache(maxsize=1 << 16)(_judge)

    def is_credential(self, token: str) -> bool:
        form = shape(token)
        return self._judge_often(form) if len(form) <= _CACHED else self._judge(form)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        base = base_spans(text)
        more = [(INFERRED, a, b) for a, b in other_tokens(text, base) if self.is_credential(text[a:b])]
        order = (*KINDS, INFERRED)
        return sorted([s[:3] for s in base] + more, key=lambda s: (s[1], order.index(s[0])))


def _rank(value: str) -> tuple[int, str]:
    return zlib.crc32(value.encode()), value


def learn_formats(docs: DataFrame, text_column: str = "text", most_examples: int = 2_000) -> FormatModel:
    """Fit the automata on the labelled credentials and ordinary tokens of all documents.

    At most ``most_examples`` distinct values of each kind are used, those with
    the lowest checksums.  Ordinary tokens are kinds by whether they hold digits,
    capitals and small letters, so that the many words leave room for the others.
    The fewer examples a kind has, the flatter its automaton and the fewer tokens it claims.
    Null texts hold no tokens.
    """

    def lowest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, set[str]] = defaultdict(set)
        for batch in batches:
            others: set[str] = set()
            for text in batch["text"].dropna():
                base = base_spans(text)
                for kind, _, _, value in base:
                    held[kind].add(value)
                others.update(text[a:b] for a, b in other_tokens(text, base))
            for token in others:
                held[ordinary_kind(token)].add(token)
            for kind, values in held.items():
                held[kind] = set(heapq.nsmallest(most_examples, values, key=_rank))
        yield pd.DataFrame([(k, v) for k, values in held.items() for v in values], columns=["kind", "value"])

    rows = docs.select(F.col(text_column).alias("text")).mapInPandas(lowest, "kind string, value string").distinct().persist()
    examples = {}
    for kind in (*KINDS, *ORDINARY):
        picked = rows.where(F.col("kind") == kind).orderBy(F.crc32("value"), "value").limit(most_examples)
        examples[kind] = [r.value for r in picked.collect()]
    rows.unpersist()
    return FormatModel(examples)


def find_secrets(docs: DataFrame, model: FormatModel, text_column: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with a column of spans (kind, start, end in code points) by start, then kind.

    Whole texts are read; a null text has no spans.  A column named like
    ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.spans(text) for text in texts.fillna("")])

    return docs.withColumn(into, spans(F.col(text_column)))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _replaced(text: str, spans: Iterable[tuple[int, int]], by: str) -> str:
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], by]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask(docs: DataFrame, model: FormatModel, text_column: str = "text", by: str = "[secret]", into: str = "masked") -> DataFrame:
    """``docs`` with each credential in the text replaced, and their number in the column ``into``.

    Overlapping credentials become one.  Null texts stay null.  Finding and replacing
    share one pass, so a task needs one Python process.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<text:string,n:int>")
    def masked(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.spans(text or "") for text in texts]
        return pd.DataFrame({"text": [_replaced(t, (s[1:] for s in spans), by) if spans else t for t, spans in zip(texts, found)],
                             "n": [len(spans) for spans in found]})

    done = docs.withColumn(into, masked(F.col(text_column)))
    return done.withColumns({text_column: F.col(into)["text"], into: F.col(into)["n"]})
