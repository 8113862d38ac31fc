"""Campaign jobs on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from voxframe.operators import campaigns as K
from voxframe.sources.tables import SCHEMAS


def _table(spark, name: str, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows], SCHEMAS[name])


def test_call_tags_spread_runs_without_an_attempt(spark):
    runs = [{"id": i, "state": "completed", "gathered_context": '{"call_disposition": "XFER", "tag_plan": "gold"}'} for i in range(400)]
    runs[7]["queued_run_id"] = 1
    queue = [{"id": 1, "retry_count": 1, "retry_reason": "busy"}]
    held = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in held}
    try:
        for k, v in held.items():
            spark.conf.set(k, v)
        tags = K.derive_call_tags(_table(spark, "runs", runs), _table(spark, "run_logs", []), _table(spark, "queued_runs", queue))
        rows = tags.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.run_id: r.tags for r in rows} == {i: ["XFER", "gold"] + ["retry", "retry_reason_busy"] * (i == 7) for i in range(400)}
    tasks = [r.task for r in rows]
    assert max(map(tasks.count, set(tasks))) < 200
