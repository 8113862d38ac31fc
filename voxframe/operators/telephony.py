"""Inbound routing and number ownership checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.functions.phones import normalize_address


def _canonical(col: str):
    return normalize_address(F.col(col))[0]


def route_inbound_calls(calls: DataFrame, numbers: DataFrame) -> DataFrame:
    """Route each inbound call to the workflow of the active number it dialled.

    ``calls``: run_id, provider, account_id, to_address.  ``numbers``:
    number_id, organization_id, provider, account_id, address, workflow_id,
    is_active.  Addresses are compared in canonical form; a call whose
    number is unknown or inactive gets null routing columns.
    """
    n = numbers.where(F.col("is_active")).select(
        "number_id", "organization_id", "provider", "account_id", _canonical("address").alias("canonical"),
        F.col("workflow_id").alias("routed_workflow_id"),
    )
    c = calls.select("run_id", "provider", "account_id", "to_address", _canonical("to_address").alias("canonical"))
    return c.join(n, ["provider", "account_id", "canonical"], "left").select(
        "run_id", "provider", "account_id", "to_address", "canonical", "number_id", "organization_id", "routed_workflow_id"
    )


def routing_conflicts(numbers: DataFrame) -> DataFrame:
    """Addresses claimed by several organizations under one carrier account, active or not."""
    n = numbers.select("provider", "account_id", "organization_id", "number_id", _canonical("address").alias("canonical"))
    g = n.groupBy("provider", "account_id", "canonical").agg(
        F.count_distinct("organization_id").alias("organizations"),
        F.array_sort(F.collect_set("organization_id")).alias("organization_ids"),
        F.count(F.lit(1)).alias("numbers"),
    )
    return g.where(F.col("organizations") > 1)
