"""Audits over the stored workflow graphs of a folder of platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxframe.operators import graphs as G
from voxframe.sources import load_tables


def audit_workflow_graphs(spark: SparkSession, path: str) -> DataFrame:
    return G.audit_workflow_graphs(load_tables(spark, path).definitions)


def node_degree_violations(spark: SparkSession, path: str) -> DataFrame:
    return G.node_degree_violations(load_tables(spark, path).definitions)


def transition_violations(spark: SparkSession, path: str) -> DataFrame:
    return G.transition_violations(load_tables(spark, path).definitions)


def required_variables(spark: SparkSession, path: str) -> DataFrame:
    return G.required_variables(load_tables(spark, path).definitions)


def trigger_path_violations(spark: SparkSession, path: str) -> DataFrame:
    return G.trigger_path_violations(load_tables(spark, path).definitions)


def mask_secrets(spark: SparkSession, path: str) -> DataFrame:
    return G.mask_secrets(load_tables(spark, path).definitions)


def sanitize_definitions(spark: SparkSession, path: str) -> DataFrame:
    return G.sanitize_definitions(load_tables(spark, path).definitions)


def write_graph_audits(spark: SparkSession, path: str, out: str) -> None:
    """Write the violation tables of all three structural audits."""
    for name, fn in (
        ("audit_workflow_graphs", audit_workflow_graphs),
        ("node_degree_violations", node_degree_violations),
        ("transition_violations", transition_violations),
    ):
        fn(spark, path).write.mode("overwrite").parquet(f"{out}/{name}")
