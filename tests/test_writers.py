"""Writers are safe to rerun: each run, cost and queued contact is stored once."""

from __future__ import annotations

import os
import tempfile

from tests.compare import spark_rows
from voxframe.plans import billing, campaigns, reports, runs


def test_run_table_rerun_keeps_each_run_once(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="runs-")
    for _ in range(2):
        runs.write_runs(spark, sf_dir, os.path.join(out, "runs"), os.path.join(out, "rejected"))
    df = spark.read.parquet(os.path.join(out, "runs"))
    assert df.count() == df.select("id").distinct().count() == runs.ingest_runs(spark, sf_dir).count()


def test_cost_rerun_prices_nothing_twice(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="costs-"), "costs")
    totals = out + "-totals"
    first = billing.write_run_costs(spark, sf_dir, out, totals)
    once = spark_rows(spark.read.parquet(totals))
    second = billing.write_run_costs(spark, sf_dir, out, totals)
    assert first > 0 and second == 0
    assert spark.read.parquet(out).count() == first
    assert once == spark_rows(spark.read.parquet(totals)) == spark_rows(billing.usage_cycles(spark, sf_dir))


def test_retry_plan_twice_adds_nothing(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="retries-")
    queue, failures = os.path.join(base, "queue"), os.path.join(base, "failures")
    counts = []
    for _ in range(2):
        campaigns.write_retry_plan(spark, sf_dir, queue, failures)
        counts.append((spark.read.parquet(queue).count(), spark.read.parquet(failures).count()))
    assert counts[0] == counts[1] and counts[0][0] > 0


def test_campaign_results_one_folder_per_campaign(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="results-"), "results")
    campaigns.write_campaign_results(spark, sf_dir, out)
    written, want = spark.read.option("header", True).option("escape", '"').csv(out), campaigns.export_campaign_results(spark, sf_dir)
    assert written.count() == want.count()
    assert sum(d.startswith("campaign_id=") for d in os.listdir(out)) == want.select("campaign_id").distinct().count()


def test_daily_reports_one_folder_per_day(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="daily-")
    reports.write_daily_reports(spark, sf_dir, out)
    days = [d for d in os.listdir(os.path.join(out, "daily_call_report")) if d.startswith("day=")]
    assert len(days) == reports.daily_call_report(spark, sf_dir).select("day").distinct().count()


def test_daily_export_quotes_every_field_per_organization(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "daily")
    reports.write_daily_export(spark, sf_dir, out, "2026-02-01")
    orgs = [d for d in os.listdir(out) if d.startswith("org=")]
    assert orgs
    first = os.path.join(out, orgs[0])
    lines = [line for f in os.listdir(first) if f.startswith("part-") for line in open(os.path.join(first, f)).read().splitlines()]
    assert lines and all(line.startswith('"') and line.endswith('"') for line in lines)
