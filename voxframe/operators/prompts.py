"""Prompt rendering and webhook requests built from run context.

Templates differ per node and contexts per run, so rendering runs in an
Arrow-batched pandas UDF over (template, context JSON) pairs; selecting the
runs, nodes and contexts, and assembling the output, stays in Spark.
"""

from __future__ import annotations

import datetime as _dt
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from voxframe.functions import json as J
from voxframe.functions.templates import render, render_json
from voxframe.operators.graphs import graph_nodes
from voxframe.operators.runs import resolve_run_definition


def _render_udf(now: _dt.datetime, as_json: bool = False):
    aware = now if now.tzinfo else now.replace(tzinfo=_dt.timezone.utc)

    @pandas_udf(T.StringType())
    def run(templates: pd.Series, contexts: pd.Series) -> pd.Series:
        out = []
        for tpl, ctx in zip(templates, contexts):
            try:
                context = json.loads(ctx) if ctx else {}
            except ValueError:
                context = {}
            if tpl is None:
                out.append(None)
            elif as_json:
                try:
                    out.append(json.dumps(render_json(json.loads(tpl), context, aware)))
                except ValueError:
                    out.append(json.dumps(render(tpl, context, aware)))
            else:
                out.append(render(tpl, context, aware))
        return pd.Series(out, dtype=object)

    return run


def run_context(runs: DataFrame, workflows: DataFrame) -> DataFrame:
    """Per run, the JSON context templates see.

    Workflow defaults, overlaid by the run's initial context, with the whole
    JSON columns under their own names for dotted paths.
    """
    wf = workflows.select(F.col("id").alias("workflow_id"), "template_context_variables")
    r = runs.join(wf, "workflow_id", "left")
    empty = F.create_map().cast("map<string,variant>")
    defaults = F.coalesce(F.try_variant_get(J.parse("template_context_variables"), "$", "map<string,variant>"), empty)
    initial = F.coalesce(F.try_variant_get(J.parse("initial_context"), "$", "map<string,variant>"), empty)
    merged = F.map_zip_with(defaults, initial, lambda k, a, b: F.coalesce(b, a))
    nested = F.create_map(
        F.lit("initial_context"), J.parse("initial_context"),
        F.lit("gathered_context"), J.parse("gathered_context"),
        F.lit("cost_info"), J.parse("cost_info"),
        F.lit("usage_info"), J.parse("usage_info"),
        F.lit("workflow_run_id"), J.parse(F.col("id").cast("string")),
    )
    ctx = F.map_concat(F.map_filter(merged, lambda k, v: ~k.isin("initial_context", "gathered_context", "cost_info", "usage_info", "workflow_run_id")), nested)
    return r.select("id", "workflow_id", "definition_id", "state", F.to_json(ctx).alias("context"))


def render_prompts(
    runs: DataFrame, workflows: DataFrame, definitions: DataFrame, now: _dt.datetime
) -> DataFrame:
    """Each run's node prompts with its context merged in (global prompt + node prompt)."""
    chosen = resolve_run_definition(runs, workflows, definitions).select("run_id", F.col("definition_id").alias("resolved"))
    ctx = run_context(runs, workflows).join(chosen, F.col("id") == F.col("run_id")).select(
        "run_id", F.coalesce("definition_id", "resolved").alias("definition_id"), "context"
    )
    nodes = graph_nodes(definitions).select(
        "definition_id", "node_id", "node_type", J.get("data", "$.prompt").alias("prompt"),
        F.coalesce(J.get("data", "$.add_global_prompt", "boolean"), F.lit(True)).alias("add_global"),
    )
    global_prompt = nodes.where(F.col("node_type") == "globalNode").groupBy("definition_id").agg(
        F.first("prompt", ignorenulls=True).alias("global_prompt")
    )
    targets = nodes.where(F.col("node_type").isin("startCall", "agentNode", "endCall") & F.col("prompt").isNotNull()).join(
        global_prompt, "definition_id", "left"
    )
    text = F.when(F.col("add_global") & F.col("global_prompt").isNotNull(),
                  F.concat_ws("\n\n", F.col("global_prompt"), F.col("prompt"))).otherwise(F.col("prompt"))
    pairs = ctx.join(targets, "definition_id")
    return pairs.select("run_id", "definition_id", "node_id", _render_udf(now)(text, F.col("context")).alias("rendered_prompt"))


def webhook_context(runs: DataFrame, workflows: DataFrame, files_url: str | None = None) -> DataFrame:
    """Per run, the JSON context of webhook payloads.

    It names the run, its workflow and campaign, and holds the call's time, contexts, usage
    (as ``cost_info``) and annotations.  ``files_url`` is where recordings and transcripts
    are served; only runs with a public access token get links to them.
    """
    wf = workflows.select(F.col("id").alias("workflow_id"), F.col("name").alias("workflow_name"))
    parts = F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss"), F.date_format("created_at", ".SSSSSS")
    time = F.concat(parts[0], F.when(parts[1] == ".000000", "").otherwise(parts[1]), F.lit("+00:00"))

    def held(column: str) -> Column:
        return F.coalesce(J.parse(column), F.parse_json(F.lit("{}")))

    def link(file: str) -> Column:
        return F.concat(F.lit(files_url and files_url.rstrip("/")), F.lit("/"), F.col("public_access_token"), F.lit(f"/{file}")).alias(f"{file}_url")

    fields = F.struct(
        F.col("id").alias("workflow_run_id"), F.col("name").alias("workflow_run_name"), "workflow_id", "workflow_name", "campaign_id",
        time.alias("call_time"), held("initial_context").alias("initial_context"), held("gathered_context").alias("gathered_context"),
        held("usage_info").alias("cost_info"), held("annotations").alias("annotations"), link("recording"), link("transcript"))
    return runs.join(wf, "workflow_id", "left").select(
        "id", "workflow_id", "definition_id", "state", F.to_json(fields, {"ignoreNullFields": "false"}).alias("context"))


DEFAULT_PAYLOAD = json.dumps({
    "workflow_run_id": "{{workflow_run_id}}",
    "initial_context": "{{initial_context}}",
    "gathered_context": "{{gathered_context}}",
    "cost_info": "{{cost_info}}",
})


def build_webhook_outbox(
    runs: DataFrame, workflows: DataFrame, definitions: DataFrame, now: _dt.datetime, files_url: str | None = None
) -> DataFrame:
    """One request per completed run and enabled webhook node that has a URL."""
    chosen = resolve_run_definition(runs, workflows, definitions).select("run_id", F.col("definition_id").alias("resolved"))
    ctx = webhook_context(runs.where(F.col("state") == "completed"), workflows, files_url).join(chosen, F.col("id") == F.col("run_id")).select(
        "run_id", F.coalesce("definition_id", "resolved").alias("definition_id"), "context"
    )
    hooks = graph_nodes(definitions).where(F.col("node_type") == "webhook").select(
        "definition_id", "node_id",
        F.coalesce(J.get("data", "$.enabled", "boolean"), F.lit(True)).alias("enabled"),
        J.get("data", "$.endpoint_url").alias("url"),
        F.upper(F.coalesce(J.get("data", "$.http_method"), F.lit("POST"))).alias("method"),
        F.coalesce(J.to_text(J.node("data", "$.payload_template")), F.lit(DEFAULT_PAYLOAD)).alias("template"),
    ).where(F.col("enabled") & F.col("url").isNotNull() & (F.col("url") != ""))
    pairs = ctx.join(hooks, "definition_id")
    return pairs.select(
        "run_id", "definition_id", "node_id", "method", "url",
        _render_udf(now, as_json=True)(F.col("template"), F.col("context")).alias("payload"),
    )
