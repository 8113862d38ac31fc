"""Toxicity of documents from a small bidirectional gated recurrent network, trained here in numpy.

A word enters the network as three learned vectors: the word's own, and those of
the most telling four and five characters in it.  Characters carry what whole
words miss, such as an insult's stem under an unseen ending.  Words and
characters that labelled toxic and clean documents use alike have no vector.
The network reads windows of words in both directions, pools its states by
attention and gives each window a score.  A document scores as its highest window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.llm.sampling import hashed_sample
from voxframe.llm.words import byte_slices, hash_spans, text_buffer, word_spans
from voxframe.session import materialize

THRESHOLD = 0.3
WINDOW, STEP = 32, 16
GRAMS = (4, 5)
INPUTS = 1 + len(GRAMS)
WIDTH = 4  # numbers in a learned vector
_BUCKETS = 1 << 17


def _keys(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of every word and of the characters starting at every byte (-1: none), word starts, texts' first words."""
    data, offsets = text_buffer(pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " "))
    starts, stops = word_spans(data, offsets)
    words = (hash_spans(data, starts, stops, lower=True) % np.uint64(_BUCKETS)).astype(np.int32)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    room = np.zeros(len(data), dtype=np.int32)  # bytes left in the word
    lengths = stops - starts
    room[np.repeat(starts, lengths) + _within(lengths)] = np.repeat(lengths, lengths) - _within(lengths)
    keys = [words]
    for n in GRAMS:
        code = np.full(len(data), n, dtype=np.uint32)
        for i in range(n):
            code[: len(data) - i] = (code[: len(data) - i] ^ lower[i:]) * np.uint32(0x01000193)
        code ^= code >> np.uint32(15)
        keys.append(np.where(room >= n, (code % np.uint32(_BUCKETS)).astype(np.int32), -1))
    return keys, starts, np.searchsorted(starts, offsets), offsets


def _within(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for each length in turn."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def word_inputs(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of every word's vectors (0: none), and where each text's words begin."""
    keys, starts, first, _ = _keys(texts)
    out = np.zeros((len(starts), INPUTS), dtype=np.int32)
    if len(starts):
        out[:, 0] = vocabulary[0][keys[0]]
        for i, key in enumerate(keys[1:], 1):
            # More telling characters have higher numbers.
            out[:, i] = np.maximum.reduceat(np.where(key >= 0, vocabulary[i][key], 0), starts)
    return out, first


def windows_of(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window: one each ``STEP`` words until a window reaches the text's end."""
    words = np.diff(first)
    counts = np.where(words > 0, 1 + np.maximum(0, -(-(words - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(words)), counts)
    return first[text] + _within(counts) * STEP, text


def gather(inputs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The windows' inputs; none past the text's end."""
    at = begins[:, None] + np.arange(WINDOW)
    return np.where((at < ends[:, None])[..., None], inputs[np.minimum(at, len(inputs) - 1)], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Network:
    """Learned vectors, two gated recurrent layers, one for each direction, attention over their states, one output.

    The vectors start from ``evidence``: how strongly each word or run of characters speaks for toxic documents.
    """

    def __init__(self, evidence: np.ndarray, hidden: int = 8, seed: int = 0):
        r = np.random.default_rng(seed)
        self.hidden = hidden
        vectors = r.normal(0, 0.1, (len(evidence) + 1, WIDTH))
        vectors[1:, 0], vectors[0] = evidence, 0
        self.p = {"e": vectors, "v": r.normal(0, 0.3, 2 * hidden), "o": r.normal(0, 0.3, 2 * hidden), "c": np.zeros(1)}
        for d in "fb":
            self.p |= {f"x{d}": r.normal(0, 0.3, (INPUTS * WIDTH, 3 * hidden)), f"h{d}": r.normal(0, 0.3, (hidden, 3 * hidden)),
                       f"b{d}": np.zeros(3 * hidden)}
        self.p = {k: x.astype(np.float32) for k, x in self.p.items()}

    def _read(self, x: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """States after each step, in the order of the words."""
        h, n = np.zeros((len(x), self.hidden), dtype=x.dtype), self.hidden
        states = np.empty((x.shape[1], len(x), n), dtype=x.dtype)
        for t in range(x.shape[1]) if d == "f" else reversed(range(x.shape[1])):
            a = x[:, t] @ self.p[f"x{d}"] + self.p[f"b{d}"]
            u = h @ self.p[f"h{d}"]
            gates = _sigmoid(a[:, : 2 * n] + u[:, : 2 * n])
            z, r = gates[:, :n], gates[:, n:]
            new = np.tanh(a[:, 2 * n :] + r * u[:, 2 * n :])
            if keep is not None:
                keep.append((t, h, u[:, 2 * n :], z, r, new))
            h = z * h + (1 - z) * new
            states[t] = h
        return states

    def logits(self, ids: np.ndarray, keep: dict | None = None) -> np.ndarray:
        x = self.p["e"][ids].reshape(*ids.shape[:2], -1)
        logs = {d: [] if keep is not None else None for d in "fb"}
        s = np.concatenate([self._read(x, d, logs[d]) for d in "fb"], axis=2)
        e = s @ self.p["v"]
        w = np.exp(e - e.max(axis=0))
        w /= w.sum(axis=0)
        pooled = (w[..., None] * s).sum(axis=0)
        if keep is not None:
            keep |= {"x": x, "logs": logs, "s": s, "w": w, "pooled": pooled}
        return pooled @ self.p["o"] + self.p["c"][0]

    def gradients(self, ids: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of labels ``y`` and its gradient for every parameter."""
        keep: dict = {}
        logit, n = self.logits(ids, keep), self.hidden
        x = keep["x"]
        loss = float(np.mean(np.maximum(logit, 0) - logit * y + np.log1p(np.exp(-np.abs(logit)))))
        g = ((_sigmoid(logit) - y) / len(y)).astype(x.dtype)
        s, w = keep["s"], keep["w"]
        out = {"o": keep["pooled"].T @ g, "c": np.array([g.sum()])}
        d_pooled = g[:, None] * self.p["o"]
        d_w = (s * d_pooled).sum(axis=2)
        d_e = w * (d_w - (w * d_w).sum(axis=0))
        out["v"] = np.einsum("tb,tbh->h", d_e, s)
        d_s = w[..., None] * d_pooled + d_e[..., None] * self.p["v"]
        d_x = np.zeros_like(x)
        for i, d in enumerate("fb"):
            wx, wh = self.p[f"x{d}"], self.p[f"h{d}"]
            gx, gh, gb = np.zeros_like(wx), np.zeros_like(wh), np.zeros_like(self.p[f"b{d}"])
            back = np.zeros((len(x), n), dtype=x.dtype)
            for t, h, un, z, r, new in reversed(keep["logs"][d]):
                dh = back + d_s[t, :, i * n : (i + 1) * n]
                d_new = dh * (1 - z) * (1 - new * new)
                d_z = dh * (h - new) * z * (1 - z)
                d_r = d_new * un * r * (1 - r)
                d_a = np.concatenate((d_z, d_r, d_new), axis=1)
                d_u = np.concatenate((d_z, d_r, d_new * r), axis=1)
                gx += x[:, t].T @ d_a
                d_x[:, t] += d_a @ wx.T
                gb += d_a.sum(axis=0)
                gh += h.T @ d_u
                back = dh * z + d_u @ wh.T
            out |= {f"x{d}": gx, f"h{d}": gh, f"b{d}": gb}
        out["e"] = np.zeros_like(self.p["e"])
        np.add.at(out["e"], ids, d_x.reshape(*ids.shape, WIDTH))
        out["e"][0] = 0
        return loss, out

    def train(self, ids: np.ndarray, document: np.ndarray, toxic: np.ndarray, steps: int = 400, batch: int = 256, rate: float = 0.01) -> None:
        """Adam on batches of half toxic and half clean windows.

        Every window of a clean document is clean.  A toxic document must have one toxic
        window; the likeliest of all its windows counts, and is chosen again as the network learns.
        """
        clean, unsure, r = np.flatnonzero(~toxic), np.flatnonzero(toxic), np.random.default_rng(1)
        if not len(clean) or not len(unsure):
            self.p["c"][:] = 4.0 if len(unsure) else -4.0
            self.p["o"][:] = 0
            return
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        likely = self.p["e"][ids[unsure], 0].sum(axis=(1, 2))
        for step in range(1, steps + 1):
            if step % 100 == 0:
                likely = np.concatenate([self.logits(ids[unsure[at : at + 4096]]) for at in range(0, len(unsure), 4096)])
            if step == 1 or step % 100 == 0:
                order = np.lexsort((-likely, document[unsure]))
                chosen = unsure[order[np.unique(document[unsure][order], return_index=True)[1]]]
            at = np.concatenate([r.choice(g, batch // 2) for g in (clean, chosen)])
            _, grad = self.gradients(ids[at], toxic[at].astype(np.float32))
            for k, v in grad.items():
                first[k] += 0.1 * (v - first[k])
                second[k] += 0.01 * (v * v - second[k])
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                self.p[k] -= (rate * move).astype(np.float32)


@dataclass
class Model:
    vocabulary: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for every text; a text without words scores 0."""
        inputs, first = word_inputs(texts, self.vocabulary)
        begins, text = windows_of(first)
        out = np.zeros(len(texts))
        if not len(begins):
            return out
        # Windows without any telling word are all alike: the network reads one of them for all.
        telling = np.concatenate(([0], np.cumsum(inputs.any(axis=1))))
        ends = first[text + 1]
        plain = telling[np.minimum(begins + WINDOW, ends)] == telling[begins]
        scores = np.full(len(begins), _sigmoid(self.network.logits(np.zeros((1, WINDOW, INPUTS), np.int32)))[0])
        rest = np.flatnonzero(~plain)
        for at in range(0, len(rest), 2048):
            part = rest[at : at + 2048]
            scores[part] = _sigmoid(self.network.logits(gather(inputs, begins[part], ends[part])))
        np.maximum.at(out, text, scores)
        return out


def _evidence(t: Column, c: Column, toxic: int, clean: int) -> Column:
    """How surely a bucket speaks for toxic (above 0) or clean documents (below 0): the end of its log-odds nearer to 0.

    Words that are only somewhat commoner in one kind, such as those of a language with more toxic documents, say nothing.
    """
    odds = F.log((t + 0.5) / (toxic + 1)) - F.log((c + 0.5) / (clean + 1))
    sure = F.abs(odds) - 3 * F.sqrt(1 / (t + 0.5) + 1 / (c + 0.5))
    return F.when((sure > 0) & (F.abs(odds) > 1.5), F.signum(odds) * sure)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", most_labels: int = 20_000) -> Model:
    """Learn from about ``most_labels`` labelled documents; rows without a label, id or text are left out.

    An id that is labelled twice counts as toxic if either label says so.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    known = hashed_sample(known, id_column, most_labels).groupBy(id_column).agg((F.max(label_column) > 0).alias("y"))
    sample = materialize(
        docs.select(id_column, F.col(text_column).alias("text")).where("text is not null")
        .join(F.broadcast(known), id_column).select("text", "y", F.xxhash64(id_column, "text").alias("document")).coalesce(8)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((INPUTS, _BUCKETS, 2), dtype=np.int64)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                keys, starts, first, offsets = _keys(part.column(0))
                for i, key in enumerate(keys):
                    bounds = first if i == 0 else offsets
                    for k, y in enumerate(part.column(1).to_pylist()):
                        own = np.unique(key[bounds[k] : bounds[k + 1]])
                        total[i, own[own >= 0], 0 if y else 1] += 1
        at = np.flatnonzero(total.any(axis=2))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(total.reshape(-1, 2)[at, j]) for j in (0, 1))],
                                         ["at", "toxic", "clean"])

    sizes = {r.y: r["count"] for r in sample.groupBy("y").count().collect()}
    counts = sample.mapInArrow(count, "at long, toxic long, clean long").groupBy("at").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    evidence = _evidence(F.col("t"), F.col("c"), sizes.get(True, 0), sizes.get(False, 0))
    telling = counts.select("at", evidence.alias("evidence")).where("evidence IS NOT NULL").toPandas()
    telling = telling.iloc[np.lexsort((telling["at"], telling["evidence"].abs()))]
    vocabulary = np.zeros((INPUTS, _BUCKETS), dtype=np.int32)
    vocabulary.flat[telling["at"].to_numpy(np.int64)] = np.arange(1, len(telling) + 1)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    width = "<i2" if len(telling) < 1 << 15 else "<i4"

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All windows with any vector; the others are alike, and one stands for them in training."""
        for batch in batches:
            for part in byte_slices(batch, "text"):
                inputs, first = word_inputs(part.column(0), shared.value)
                begins, text = windows_of(first)
                found = np.concatenate(([0], np.cumsum(inputs.any(axis=1))))
                some = found[np.minimum(begins + WINDOW, first[text + 1])] > found[begins]
                begins, text = begins[some], text[some]
                if len(begins):
                    x = gather(inputs, begins, first[text + 1]).astype(width)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(2).take(pa.array(text)), pa.array(begins - first[text]), pa.array([w.tobytes() for w in x], pa.binary()),
                         part.column(1).take(pa.array(text))], ["document", "begin", "x", "y"])

    found = sample.mapInArrow(windows, "document long, begin long, x binary, y boolean").toArrow().combine_chunks()
    # Sorted, so that the model doesn't depend on how the rows were dealt.
    order = np.lexsort((found["begin"].to_numpy(), found["document"].to_numpy()))
    document, toxic = found["document"].to_numpy()[order], found["y"].to_numpy()[order].astype(bool)
    held = [np.frombuffer(c.buffers()[2], dtype=width)[: len(c) * WINDOW * INPUTS] for c in found["x"].chunks if len(c)]
    ids = np.concatenate([*held, np.zeros(WINDOW * INPUTS, dtype=width)]).reshape(-1, WINDOW, INPUTS)[np.append(order, len(order))]
    del found, held
    network = Network(telling["evidence"].to_numpy(np.float64))
    network.train(ids, np.append(document, 0), np.append(toxic, False))
    return Model(vocabulary, network)


def score(docs: DataFrame, model: Model, text_column: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a toxicity from 0 to 1 over the whole text; null and blank texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        table = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [shared.value.score(part.column(0)) for part in byte_slices(table, "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(into, scores(F.col(text_column)))
