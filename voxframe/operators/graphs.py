"""Audits over stored workflow graphs.

Each definition's ``workflow_json`` is parsed once into VARIANT and its nodes
and edges are exploded into rows; every check is then a join or aggregate
keyed by ``definition_id``, so all graphs are audited in one pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxframe.functions import json as J

# Node types whose graph position is constrained, and how.
NO_INCOMING = ("startCall", "trigger", "globalNode", "webhook", "qa")
NO_OUTGOING = ("endCall", "globalNode", "webhook", "qa")
MIN_ONE_INCOMING = ("agentNode", "endCall")
# Placeholder names filled by the platform itself, never by contact data.
SYSTEM_VARIABLES = ("campaign_id", "provider", "source_uuid")
TRIGGER_PATH_MAX = 36


def parsed_definitions(definitions: DataFrame) -> DataFrame:
    return definitions.select(F.col("id").alias("definition_id"), "workflow_id", J.parse("workflow_json").alias("j"))


def graph_nodes(definitions: DataFrame) -> DataFrame:
    """One row per node: position in the list, id, type and data (VARIANT)."""
    d = parsed_definitions(definitions)
    nodes = d.select(
        "definition_id", "workflow_id",
        F.posexplode(F.try_variant_get("j", "$.nodes", "array<variant>")).alias("node_pos", "n"),
    )
    return nodes.select(
        "definition_id", "workflow_id", "node_pos",
        J.get("n", "$.id").alias("node_id"),
        J.get("n", "$.type").alias("node_type"),
        J.node("n", "$.data").alias("data"),
    )


def graph_edges(definitions: DataFrame) -> DataFrame:
    d = parsed_definitions(definitions)
    edges = d.select(
        "definition_id", "workflow_id",
        F.posexplode(F.try_variant_get("j", "$.edges", "array<variant>")).alias("edge_pos", "e"),
    )
    return edges.select(
        "definition_id", "workflow_id", "edge_pos",
        J.get("e", "$.id").alias("edge_id"),
        J.get("e", "$.source").alias("source"),
        J.get("e", "$.target").alias("target"),
        J.node("e", "$.data").alias("data"),
    )


def audit_workflow_graphs(definitions: DataFrame) -> DataFrame:
    """Structural violations: start-node count, dangling endpoints, forbidden edge directions."""
    d = parsed_definitions(definitions)
    invalid = d.where(F.col("j").isNull()).select(
        "definition_id", F.lit(None).cast("string").alias("edge_id"), F.lit(None).cast("string").alias("source_id"),
        F.lit(None).cast("string").alias("target_id"), F.lit("invalid_json").alias("reason"),
    )
    nodes = graph_nodes(definitions)
    starts = d.where(F.col("j").isNotNull()).select("definition_id").join(
        nodes.groupBy("definition_id").agg(F.count_if(F.col("node_type") == "startCall").alias("n")),
        "definition_id", "left",
    )
    n = F.coalesce("n", F.lit(0))
    graph_rows = starts.where(n != 1).select(
        "definition_id", F.lit("(graph)").alias("edge_id"), F.lit(None).cast("string").alias("source_id"),
        F.lit(None).cast("string").alias("target_id"),
        F.when(n == 0, "no_start_node").otherwise(F.concat(F.lit("multiple_start_nodes:"), n.cast("string"))).alias("reason"),
    )
    # Node ids may repeat inside a broken graph; any node with the id counts.
    types = nodes.groupBy("definition_id", "node_id").agg(F.first("node_type", ignorenulls=True).alias("node_type"))
    src, tgt = (types.select("definition_id", F.col("node_id").alias(end), F.col("node_type").alias(f"{end[:3]}_type"), F.lit(True).alias(f"has_{end}"))
                for end in ("source", "target"))
    e = graph_edges(definitions).join(src, ["definition_id", "source"], "left").join(tgt, ["definition_id", "target"], "left")
    edge_id = F.coalesce(F.col("edge_id"), F.concat(F.col("source"), F.lit("->"), F.col("target")))
    reasons = F.array_compact(F.array(
        F.when(F.col("has_source").isNull(), F.lit("source_id_missing")),
        F.when(F.col("has_target").isNull(), F.lit("target_id_missing")),
        F.when(F.col("sou_type").isin(*NO_OUTGOING), F.concat(F.lit("source_max_outgoing_0:"), F.col("sou_type"))),
        F.when(F.col("tar_type").isin(*NO_INCOMING), F.concat(F.lit("target_max_incoming_0:"), F.col("tar_type"))),
    ))
    edge_rows = e.select(
        "definition_id", edge_id.alias("edge_id"), F.col("source").alias("source_id"), F.col("target").alias("target_id"),
        F.explode(reasons).alias("reason"),
    ).distinct()
    return invalid.unionByName(graph_rows).unionByName(edge_rows)


def node_degree_violations(definitions: DataFrame) -> DataFrame:
    """Nodes breaking their type's in/out-degree limits (distinct neighbours), and extra global nodes."""
    nodes = graph_nodes(definitions).select("definition_id", "node_id", "node_type")
    ids = nodes.select("definition_id", "node_id").distinct()
    e = graph_edges(definitions).select("definition_id", "source", "target")
    e = e.join(ids.withColumnRenamed("node_id", "source"), ["definition_id", "source"], "left_semi").join(
        ids.withColumnRenamed("node_id", "target"), ["definition_id", "target"], "left_semi"
    )
    outdeg = e.groupBy("definition_id", F.col("source").alias("node_id")).agg(F.count_distinct("target").alias("out_deg"))
    indeg = e.groupBy("definition_id", F.col("target").alias("node_id")).agg(F.count_distinct("source").alias("in_deg"))
    deg = nodes.join(indeg, ["definition_id", "node_id"], "left").join(outdeg, ["definition_id", "node_id"], "left")
    i, o = F.coalesce("in_deg", F.lit(0)), F.coalesce("out_deg", F.lit(0))
    rules = F.array_compact(F.array(
        F.when(F.col("node_type").isin(*NO_INCOMING) & (i > 0), F.lit("no_incoming_allowed")),
        F.when(F.col("node_type").isin(*MIN_ONE_INCOMING) & (i < 1), F.lit("min_incoming_1")),
        F.when(F.col("node_type").isin(*NO_OUTGOING) & (o > 0), F.lit("no_outgoing_allowed")),
    ))
    node_rows = deg.select("definition_id", "node_id", "node_type", F.explode(rules).alias("rule"))
    globals_ = (
        nodes.where(F.col("node_type") == "globalNode").groupBy("definition_id").count().where(F.col("count") > 1)
        .select("definition_id", F.lit(None).cast("string").alias("node_id"), F.lit("globalNode").alias("node_type"),
                F.lit("multiple_global_nodes").alias("rule"))
    )
    return node_rows.unionByName(globals_)


def transition_violations(definitions: DataFrame) -> DataFrame:
    """Errors and warnings about automatic transition edges per source node."""
    nodes = graph_nodes(definitions).select("definition_id", F.col("node_id").alias("source"), "node_type").dropDuplicates(
        ["definition_id", "source"]
    )
    e = graph_edges(definitions).select(
        "definition_id", "source", (J.get("data", "$.transition_mode") == "auto").alias("auto")
    ).withColumn("auto", F.coalesce("auto", F.lit(False)))
    per = e.groupBy("definition_id", "source").agg(
        F.count_if("auto").alias("n_auto"), F.count_if(~F.col("auto")).alias("n_llm")
    ).join(nodes, ["definition_id", "source"], "left")
    rows = F.array_compact(F.array(
        F.when((F.col("node_type") == "endCall") & (F.col("n_auto") > 0),
               F.struct(F.lit("error").alias("severity"), F.lit("end_auto_edge").alias("rule"))),
        F.when(F.col("n_auto") > 1, F.struct(F.lit("error").alias("severity"), F.lit("multiple_auto_edges").alias("rule"))),
        F.when((F.col("n_auto") == 1) & (F.col("n_llm") >= 1),
               F.struct(F.lit("warning").alias("severity"), F.lit("auto_hides_llm").alias("rule"))),
    ))
    return per.select("definition_id", F.col("source").alias("node_id"), F.explode(rows).alias("r")).select(
        "definition_id", "node_id", "r.severity", "r.rule"
    )


PLACEHOLDER = r"\{\{\s*([^\s|}]+)\s*(\||\}\})"


def required_variables(definitions: DataFrame) -> DataFrame:
    """Template variables each graph needs from contact data."""
    n = graph_nodes(definitions)
    texts = n.select("definition_id", F.explode(F.array(J.get("data", "$.prompt"), J.get("data", "$.greeting"))).alias("t"))
    texts = texts.unionByName(
        graph_edges(definitions).select("definition_id", J.get("data", "$.transition_speech").alias("t"))
    ).where(F.col("t").isNotNull())
    found = texts.select(
        "definition_id",
        F.arrays_zip(
            F.regexp_extract_all("t", F.lit(PLACEHOLDER), 1).alias("name"),
            F.regexp_extract_all("t", F.lit(PLACEHOLDER), 2).alias("end"),
        ).alias("m"),
    ).select("definition_id", F.explode("m").alias("m"))
    keep = (F.col("m.end") == "}}") & ~F.col("m.name").contains(".") & ~F.col("m.name").isin(*SYSTEM_VARIABLES)
    return found.where(keep).select("definition_id", F.col("m.name").alias("variable")).distinct()


def trigger_path_violations(definitions: DataFrame) -> DataFrame:
    """Trigger nodes whose path is not a short identifier, or repeats an earlier trigger's path."""
    n = graph_nodes(definitions).where(F.col("node_type") == "trigger")
    n = n.select("definition_id", "node_id", "node_pos", J.is_string("data", "$.trigger_path").alias("is_str"),
                 J.get("data", "$.trigger_path").alias("trigger_path"))
    earlier = F.row_number().over(Window.partitionBy("definition_id", "trigger_path").orderBy("node_pos"))
    n = n.withColumn("_dup", F.when(F.col("is_str"), earlier > 1).otherwise(F.lit(False)))
    rule = (
        F.when(~F.coalesce(F.col("is_str"), F.lit(False)), "not_a_string")
        .when(F.length("trigger_path") > TRIGGER_PATH_MAX, "too_long")
        .when(~F.col("trigger_path").rlike(r"\A[A-Za-z0-9_-]+\z"), "bad_characters")
        .when(F.col("_dup"), "duplicate")
    )
    return n.select("definition_id", "node_id", F.when(F.col("is_str"), F.col("trigger_path")).alias("trigger_path"),
                    rule.alias("rule")).where(F.col("rule").isNotNull())


# Secret data keys per node type that exports must mask.
DEFAULT_SECRET_FIELDS = {"qa": ("qa_api_key",), "webhook": ("secret_token",)}


def mask_value(v):
    n = F.length(v)
    return F.when(n > 4, F.concat(F.repeat(F.lit("*"), n - 4), F.substring(v, -4, 4))).otherwise(F.repeat(F.lit("*"), n))


def _by_type(keys: dict[str, tuple[str, ...]]) -> Column:
    return F.create_map(*[x for kind, own in keys.items() for x in (F.lit(kind), F.array(*map(F.lit, own)))])


def _edit_data(v: Column, change: Callable[[Column, Column], Column]) -> Column:
    """A node or edge with its ``data`` replaced by ``change(node, data)``."""
    return J.edit_object(v, lambda key, value: F.when(key == "data", change(v, value)).otherwise(value))


def mask_secrets(definitions: DataFrame, fields: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Export copy of each graph with secret values starred except their last four characters.

    Only the named keys in the ``data`` of nodes of their type change.
    """
    keys = _by_type(fields or DEFAULT_SECRET_FIELDS)

    def secret(node: Column, key: Column, value: Column) -> Column:
        named = F.array_contains(F.element_at(keys, J.get(node, "$.type")), key)
        return F.coalesce(named & J.is_string(value, "$") & (F.length(J.get(value, "$")) > 0), F.lit(False))

    def masked(node: Column) -> Column:
        return _edit_data(node, lambda n, data: J.edit_object(
            data, lambda k, v: F.when(secret(n, k, v), mask_value(J.get(v, "$")).cast("variant")).otherwise(v)))

    def count(node: Column) -> Column:
        data = F.try_variant_get(node, "$.data", "map<string,variant>")
        return F.coalesce(F.size(F.map_keys(F.map_filter(data, lambda k, v: secret(node, k, v)))), F.lit(0))

    d = parsed_definitions(definitions)
    graph = J.edit_object(F.col("j"), lambda key, value: F.when(key == "nodes", J.edit_list(value, masked)).otherwise(value))
    counts = F.transform(F.try_variant_get("j", "$.nodes", "array<variant>"), count)
    total = F.aggregate(counts, F.lit(0), lambda a, b: a + F.greatest(b, F.lit(0)))
    return d.select("definition_id", J.to_text(graph).alias("masked_json"), F.coalesce(total, F.lit(0)).alias("masked"))


# Data keys each node and edge type may carry; anything else is dropped on save.
ALLOWED_NODE_KEYS = {
    "startCall": ("name", "prompt", "greeting", "is_start", "allow_interrupt", "extraction_enabled",
                  "extraction_prompt", "extraction_variables", "add_global_prompt", "tool_uuids", "document_uuids"),
    "agentNode": ("name", "prompt", "allow_interrupt", "extraction_enabled", "extraction_prompt",
                  "extraction_variables", "add_global_prompt", "tool_uuids", "document_uuids"),
    "endCall": ("name", "prompt", "extraction_enabled", "extraction_prompt", "extraction_variables", "add_global_prompt"),
    "globalNode": ("name", "prompt"),
    "trigger": ("name", "trigger_path", "enabled"),
    "webhook": ("name", "enabled", "http_method", "endpoint_url", "secret_token", "custom_headers", "payload_template"),
    "qa": ("name", "enabled", "qa_api_key", "qa_model", "qa_prompt", "qa_min_call_duration", "qa_voicemail_calls",
           "qa_sample_rate"),
}
ALLOWED_EDGE_KEYS = ("label", "condition", "transition_mode", "transition_speech")


def sanitize_definitions(
    definitions: DataFrame, node_keys: dict[str, tuple[str, ...]] | None = None, edge_keys: tuple[str, ...] | None = None
) -> DataFrame:
    """Each graph as it is saved: without the data keys that a node's or edge's type doesn't know.

    ``workflow_json`` is the whole graph and ``dropped`` the number of keys taken out.  Nodes of
    unknown types, and everything outside ``data``, stay as they are.
    """
    by_type, on_edges = _by_type(node_keys or ALLOWED_NODE_KEYS), F.array(*map(F.lit, edge_keys or ALLOWED_EDGE_KEYS))
    allowed = {"nodes": lambda node: F.element_at(by_type, J.get(node, "$.type")), "edges": lambda edge: on_edges}

    def clean(part: str) -> Callable[[Column], Column]:
        def known(element: Column, key: Column) -> Column:
            return F.coalesce(F.array_contains(allowed[part](element), key), F.lit(True))

        return lambda element: _edit_data(element, lambda e, data: J.edit_object(data, lambda k, v: v, keep=lambda k: known(e, k)))

    def keys(graph: Column) -> Column:
        data = [F.coalesce(F.try_variant_get(graph, f"$.{part}", "array<variant>"), F.array().cast("array<variant>")) for part in allowed]
        sizes = F.transform(F.concat(*data), lambda e: F.coalesce(F.size(F.map_keys(F.try_variant_get(e, "$.data", "map<string,variant>"))), F.lit(0)))
        return F.aggregate(sizes, F.lit(0), lambda a, b: a + F.greatest(b, F.lit(0)))

    graph = J.edit_object(F.col("j"), lambda key, value: F.when(key == "nodes", J.edit_list(value, clean("nodes"))).when(
        key == "edges", J.edit_list(value, clean("edges"))).otherwise(value))
    d = parsed_definitions(definitions).withColumn("clean", graph)
    return d.select("definition_id", "workflow_id", J.to_text("clean").alias("workflow_json"), (keys(F.col("j")) - keys(F.col("clean"))).alias("dropped"))
