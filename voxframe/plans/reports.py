"""Daily reports and exports over a folder of platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.operators import reports as P
from voxframe.sources import load_tables


def daily_call_report(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return P.daily_call_report(t.runs, t.workflows, t.organizations)


def disposition_distribution(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return P.disposition_distribution(t.runs, t.workflows, t.organizations)


def duration_histogram(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return P.duration_histogram(t.runs, t.workflows, t.organizations)


def export_daily_runs(spark: SparkSession, path: str, date: str = "2026-02-01") -> DataFrame:
    t = load_tables(spark, path)
    return P.export_daily_runs(t.runs, t.workflows, t.organizations, date)


def daily_usage(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return P.daily_usage(t.runs, t.workflows, t.organizations)


def local_call_times(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return P.local_call_times(t.runs, t.workflows, t.organizations)


def write_daily_reports(spark: SparkSession, path: str, out: str) -> None:
    """Write the three daily reports, one folder per report, partitioned by day.

    ``partitionOverwriteMode=dynamic`` replaces only the days present in this
    run, so a rerun after a failure rewrites its days and leaves others alone.
    """
    for name, df in (
        ("daily_call_report", daily_call_report(spark, path)),
        ("disposition_distribution", disposition_distribution(spark, path)),
        ("duration_histogram", duration_histogram(spark, path)),
    ):
        (df.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{out}/{name}"))


def write_daily_export(spark: SparkSession, path: str, out: str, date: str) -> None:
    """CSV of one day's runs, every field quoted, one folder per organization."""
    df = export_daily_runs(spark, path, date).withColumn("org", F.col("organization_id"))
    (df.hint("rebalance", "org").write.mode("overwrite").option("header", True).option("quoteAll", True)
     .partitionBy("org").csv(out))


def export_run_report(spark: SparkSession, path: str, workflow_id: int = 1, campaign_id: int | None = None,
                      base_url: str = "https://app.example.invalid") -> DataFrame:
    t = load_tables(spark, path)
    return P.export_run_report(t.runs, t.workflows, workflow_id, campaign_id, base_url)


def write_run_report(spark: SparkSession, path: str, out: str, workflow_id: int | None = None,
                     campaign_id: int | None = None, base_url: str = "") -> None:
    """The wide run report as CSV files with a header, whose names follow the report's order."""
    t = load_tables(spark, path)
    report = P.export_run_report(t.runs, t.workflows, workflow_id, campaign_id, base_url)
    report.write.mode("overwrite").option("header", True).csv(out)


def hourly_call_volume(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return P.hourly_call_volume(t.runs, t.workflows, t.organizations, t.run_logs)
