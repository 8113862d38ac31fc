"""Usage, cost and billing jobs over a folder of platform tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from voxframe.operators import billing as B
from voxframe.sources import load_tables
from voxframe.sources.files import without_written

DEFAULT_NOW = _dt.datetime(2026, 3, 15, 0, 0, 0)


def usage_by_model(spark: SparkSession, path: str) -> DataFrame:
    return B.usage_by_model(load_tables(spark, path).runs)


def settle_run_costs(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return B.settle_run_costs(t.runs, t.workflows, t.organizations, t.prices)


def billing_periods(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return B.billing_periods(t.runs, t.workflows, t.organizations)


def usage_cycles(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return B.usage_cycles(t.runs, t.workflows, t.organizations, t.prices)


def quota_status(spark: SparkSession, path: str, now: _dt.datetime = DEFAULT_NOW, estimate: float = 0.0) -> DataFrame:
    t = load_tables(spark, path)
    return B.quota_status(t.runs, t.workflows, t.organizations, t.prices, now, estimate)


def embedding_costs(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return B.embedding_costs(t.kb_chunks, t.kb_queries, t.prices)


def write_run_costs(spark: SparkSession, path: str, costs_out: str, totals_out: str) -> int:
    """Append newly settled runs to the per-run cost table and bring the usage-cycle totals up to date.

    Returns how many runs were added.  Runs that have a cost are left out, and
    the totals are summed from the cost table, so a rerun changes neither.
    """
    staged = without_written(settle_run_costs(spark, path), costs_out, ["run_id"]).persist()
    added = staged.count()
    staged.write.mode("append").parquet(costs_out)
    staged.unpersist()
    totals = B.usage_cycles_from(spark.read.parquet(costs_out), billing_periods(spark, path), load_tables(spark, path).runs)
    totals.write.mode("overwrite").parquet(totals_out)
    return added
