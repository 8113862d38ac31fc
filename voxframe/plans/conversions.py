"""Typed contact values and trigger reconciliation over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.functions import json as J
from voxframe.operators import conversions as CV
from voxframe.operators.graphs import graph_nodes
from voxframe.operators.runs import workflow_definition
from voxframe.sources import load_tables

# Contact fields and the type each tool parameter expects.
DEFAULT_SPEC = {"phone_number": ("string", True), "first_name": ("string", True), "retry_attempt": ("number", False),
                "is_retry": ("boolean", False)}


def coerce_variables(spark: SparkSession, path: str, spec: dict | None = None) -> DataFrame:
    t = load_tables(spark, path)
    q = t.queued_runs.select(F.col("id").alias("queued_run_id"), J.string_map(J.parse("context_variables")).alias("values"))
    return CV.coerce_variables(q, ["queued_run_id"], "values", spec or DEFAULT_SPEC)


def reconcile_triggers(spark: SparkSession, path: str) -> DataFrame:
    """Triggers of each workflow's chosen graph against those of its other stored versions.

    Versions still published hold active triggers; archived versions hold
    archived ones.
    """
    t = load_tables(spark, path)
    trig = graph_nodes(t.definitions).where(F.col("node_type") == "trigger").select(
        "definition_id", "workflow_id", J.get("data", "$.trigger_path").alias("trigger_path")
    ).where(F.col("trigger_path").isNotNull())
    chosen = workflow_definition(t.workflows, t.definitions).select(F.col("definition_id").alias("chosen"), "workflow_id")
    wanted = trig.join(chosen, (trig["definition_id"] == chosen["chosen"]) & (trig["workflow_id"] == chosen["workflow_id"]), "left_semi")
    others = trig.join(chosen, (trig["definition_id"] == chosen["chosen"]), "left_anti").join(
        t.definitions.select(F.col("id").alias("definition_id"), "status"), "definition_id")
    existing = others.where(F.col("status").isin("published", "archived")).select(
        "workflow_id", "trigger_path", F.when(F.col("status") == "published", "active").otherwise("archived").alias("state"))
    return CV.reconcile_triggers(wanted.select("workflow_id", "trigger_path"), existing,
                                 chosen.where(F.col("chosen").isNotNull()).select("workflow_id"))
