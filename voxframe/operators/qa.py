"""Model-backed review jobs: call scoring, variable extraction and node summaries.

Spark selects the work, builds every prompt from table data and parses the
answers; the model is any ``model_fn(prompt: str) -> str`` supplied by the
caller and runs inside ``mapInPandas`` tasks.  A model error is recorded on
its own row and never fails the job.  Because a retried task calls the model
again, write results out once (for example keyed by a hash of the prompt)
when the model is costly.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxframe.functions import json as J
from voxframe.operators.dialogue import repair_text
from voxframe.operators.events import call_metrics, conversation_lines
from voxframe.operators.graphs import graph_edges, graph_nodes
from voxframe.operators.runs import qa_selection

ModelFn = Callable[[str], str]

QA_PROMPT = (
    "Review this segment of a call. Reply with JSON holding tags (list), summary, score (0-10) and sentiment.\n"
    "Metrics: {metrics}\nEarlier in the call:\n{prior}\nSegment transcript:\n{transcript}\n"
)
EXTRACT_PROMPT = "From the conversation below, extract these variables as a JSON object: {spec}\n\n{history}\n"
SUMMARY_PROMPT = "Summarise what this conversation step does in one sentence.\nPrompt: {prompt}\nTools: {tools}\nExits: {exits}\n"


def stand_in_model(prompt: str) -> str:
    """A deterministic stand-in for a hosted model: same prompt, same answer.

    It derives tags from the most frequent words, a score from a hash of the
    prompt, and echoes a summary; it exists so the plumbing can run offline.
    """
    words = [w for w in prompt.lower().split() if w.isalpha() and len(w) > 3]
    counts: dict[str, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    tags = [w for w, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]]
    h = int(hashlib.md5(prompt.encode("utf-8")).hexdigest()[:8], 16)
    return json.dumps({
        "tags": tags, "summary": " ".join(prompt.split()[-12:]), "score": h % 11,
        "sentiment": ("negative", "neutral", "positive")[h % 3], "topic": tags[0] if tags else None,
    })


def _call(model_fn: ModelFn, prompt: str) -> tuple[str | None, str | None]:
    try:
        return model_fn(prompt), None
    except Exception as exc:  # the model's failure is data for this row only
        return None, f"{type(exc).__name__}: {exc}"


_SCORED = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("segment_no", T.IntegerType()),
    T.StructField("node_id", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("summary", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("sentiment", T.StringType()), T.StructField("error", T.StringType()),
])


def score_call_quality(runs: DataFrame, run_logs: DataFrame, model_fn: ModelFn, seed: int = 0) -> DataFrame:
    """Per node segment of each run selected for review: tags, summary, score and sentiment."""
    chosen = qa_selection(runs, seed=seed).where("selected").select("run_id")
    lines = conversation_lines(run_logs).join(chosen, "run_id", "left_semi")
    any_null = F.max(F.col("node_id").isNull().cast("int")).over(Window.partitionBy("run_id")) == 1
    lines = lines.withColumn("seg_node", F.when(any_null, F.lit(None).cast("string")).otherwise(F.col("node_id")))
    segs = lines.groupBy("run_id", "seg_node").agg(
        F.min("position").alias("_first"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "line"))), lambda s: s["line"]), "\n").alias("transcript"),
    )
    w = Window.partitionBy("run_id").orderBy("_first")
    segs = segs.withColumn("segment_no", F.row_number().over(w).cast("int")).withColumn(
        "prior", F.array_join(F.collect_list("transcript").over(w.rowsBetween(Window.unboundedPreceding, -1)), "\n")
    )
    # A call that is one unnamed segment is judged by the metrics of the whole run.
    metrics = call_metrics(run_logs).select(
        F.col("run_id").alias("_run"), F.when(F.col("level") == "node", F.col("node_id")).alias("_node"), "level",
        F.to_json(F.struct("speech_turns", "avg_latency_s", "max_latency_s", "avg_ttfb_s")).alias("metrics"),
    )
    metrics = metrics.where((F.col("level") != "node") | F.col("_node").isNotNull())
    same = (F.col("run_id") == F.col("_run")) & F.col("seg_node").eqNullSafe(F.col("_node"))
    todo = segs.join(metrics, same, "left").select(
        "run_id", "segment_no", F.col("seg_node").alias("node_id"), "transcript", "prior", "metrics"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                prompt = QA_PROMPT.format(metrics=r.metrics or "{}", prior=r.prior or "", transcript=r.transcript)
                answer, error = _call(model_fn, prompt)
                parsed = json.loads(repair_text(answer)[0]) if answer is not None else {}
                if not isinstance(parsed, dict):
                    parsed = {}
                tags = parsed.get("tags") if isinstance(parsed.get("tags"), list) else []
                score = parsed.get("score")
                out.append((r.run_id, r.segment_no, r.node_id, [str(t) for t in tags],
                            parsed.get("summary"), float(score) if isinstance(score, (int, float)) else None,
                            parsed.get("sentiment"), error))
            yield pd.DataFrame(out, columns=[f.name for f in _SCORED.fields])

    return todo.mapInPandas(run, _SCORED)


_EXTRACTED = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("variables", T.MapType(T.StringType(), T.StringType())),
    T.StructField("calls", T.IntegerType()), T.StructField("errors", T.ArrayType(T.StringType())),
])


def extract_variables(run_logs: DataFrame, spec: dict[str, str], model_fn: ModelFn) -> DataFrame:
    """Variables per run, asked once per node segment with the history so far; later values win."""
    lines = conversation_lines(run_logs)
    any_null = F.max(F.col("node_id").isNull().cast("int")).over(Window.partitionBy("run_id")) == 1
    lines = lines.withColumn("seg_node", F.when(any_null, F.lit("")).otherwise(F.coalesce("node_id", F.lit(""))))
    per_run = lines.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("position", "seg_node", "line"))).alias("lines"))
    spec_text = json.dumps(spec, sort_keys=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for run_id, rows in zip(pdf["run_id"], pdf["lines"]):
                ends, seen = [], []
                for i, row in enumerate(rows):
                    if row["seg_node"] not in seen:
                        seen.append(row["seg_node"])
                    if i + 1 == len(rows) or rows[i + 1]["seg_node"] != row["seg_node"]:
                        ends.append(i)
                merged: dict[str, str] = {}
                errors = []
                for end in ends:
                    history = "\n".join(r["line"] for r in rows[: end + 1])
                    answer, error = _call(model_fn, EXTRACT_PROMPT.format(spec=spec_text, history=history))
                    if error:
                        errors.append(error)
                        continue
                    value = json.loads(repair_text(answer)[0])
                    if isinstance(value, dict):
                        for k, v in value.items():
                            if k in spec and v is not None:
                                merged[k] = v if isinstance(v, str) else json.dumps(v)
                out.append((int(run_id), merged, len(ends), errors))
            yield pd.DataFrame(out, columns=[f.name for f in _EXTRACTED.fields])

    return per_run.mapInPandas(run, _EXTRACTED)


_SUMMARIES = T.StructType([
    T.StructField("definition_id", T.LongType()), T.StructField("node_id", T.StringType()),
    T.StructField("summary", T.StringType()), T.StructField("error", T.StringType()),
])


def summarize_nodes(definitions: DataFrame, model_fn: ModelFn) -> DataFrame:
    """Summaries for start and agent nodes that lack one, from prompt, tools and outgoing edges."""
    nodes = graph_nodes(definitions).where(
        F.col("node_type").isin("startCall", "agentNode")
        & (F.coalesce(J.get("data", "$.summary"), F.lit("")) == "")
    ).select(
        "definition_id", "node_id", J.get("data", "$.prompt").alias("prompt"),
        F.coalesce(J.to_text(J.node("data", "$.tool_uuids")), F.lit("[]")).alias("tools"),
    )
    exits = graph_edges(definitions).groupBy("definition_id", F.col("source").alias("node_id")).agg(
        F.array_join(F.array_sort(F.collect_list(F.concat_ws(": ", J.get("data", "$.label"), J.get("data", "$.condition")))), "; ").alias("exits")
    )
    todo = nodes.join(exits, ["definition_id", "node_id"], "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                answer, error = _call(model_fn, SUMMARY_PROMPT.format(prompt=r.prompt or "", tools=r.tools, exits=r.exits or ""))
                summary = None
                if answer is not None:
                    parsed = json.loads(repair_text(answer)[0])
                    summary = parsed.get("summary") if isinstance(parsed, dict) and "raw" not in parsed else answer.strip()
                out.append((r.definition_id, r.node_id, summary, error))
            yield pd.DataFrame(out, columns=[f.name for f in _SUMMARIES.fields])

    return todo.mapInPandas(run, _SUMMARIES)
