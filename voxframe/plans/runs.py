"""Run tables, listings and search over a folder of platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxframe.operators import runs as R
from voxframe.sources import load_tables


def ingest_runs(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return R.typed_runs(t.runs, t.workflows)


def report_fields(spark: SparkSession, path: str) -> DataFrame:
    return R.report_fields(load_tables(spark, path).runs)


def map_dispositions(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return R.map_dispositions(t.runs, t.workflows, t.organizations)


def run_listing(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return R.run_listing(t.runs, t.workflows, t.organizations)


def search_runs(spark: SparkSession, path: str, **filters) -> DataFrame:
    return R.search_runs(load_tables(spark, path).runs, **filters)


def latest_run_per_call(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return R.latest_run_per_call(t.runs, t.campaigns)


def disposition_catalog(spark: SparkSession, path: str) -> DataFrame:
    return R.disposition_catalog(load_tables(spark, path).runs)


def qa_tags(spark: SparkSession, path: str) -> DataFrame:
    return R.qa_tags(load_tables(spark, path).runs)


def qa_selection(spark: SparkSession, path: str, min_seconds: float = 15, include_voicemail: bool = False,
                 sample_rate: int = 100, seed: int = 0) -> DataFrame:
    return R.qa_selection(load_tables(spark, path).runs, min_seconds, include_voicemail, sample_rate, seed)


def workflow_counts(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return R.workflow_counts(t.workflows, t.runs)


def resolve_run_definition(spark: SparkSession, path: str, use_draft: bool = False) -> DataFrame:
    t = load_tables(spark, path)
    return R.resolve_run_definition(t.runs, t.workflows, t.definitions, use_draft)


def version_history(spark: SparkSession, path: str) -> DataFrame:
    return R.version_history(load_tables(spark, path).definitions)


def usage_history(spark: SparkSession, path: str, organization_id: int = 1, page: int = 1, limit: int = 50) -> DataFrame:
    t = load_tables(spark, path)
    return R.usage_history(t.runs, t.workflows, organization_id, page, limit)


def compare_versions(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return R.compare_versions(t.runs, t.definitions)


def write_runs(spark: SparkSession, path: str, out: str, rejected_out: str) -> None:
    """Write the typed run table partitioned by run date, and set aside rows with unparsable JSON.

    Partitions are overwritten dynamically: a rerun after a stop rewrites the
    dates it covers, so every run is stored exactly once.
    """
    t = load_tables(spark, path)
    (R.typed_runs(t.runs, t.workflows).hint("rebalance", "run_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(out))
    R.unparsable_runs(t.runs).write.mode("overwrite").parquet(rejected_out)
