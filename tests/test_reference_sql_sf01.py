"""Jobs whose answer is empty on the small tables, compared with their reference query at sf0.1."""

from __future__ import annotations

import importlib
import os

import duckdb
import pytest

from tests.compare import assert_same
from tests.conftest import DATA_ROOT
from voxframe.sources.tables import SCHEMAS

JOBS = {"monitor_campaign_failures": "campaigns", "detect_idle_campaigns": "campaigns", "dedupe_documents": "knowledge"}
BIG = os.path.join(DATA_ROOT, "sf0.1")


@pytest.fixture(scope="module")
def duck_big():
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(BIG, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def test_search_filters_match_sql(spark, duck, sf_dir):
    from voxframe.plans.runs import search_runs

    df = search_runs(spark, sf_dir, dispositions=["XFER", "NI"], status="completed", number=" 555 ",
                     min_duration=10, max_duration=200.5, sort_by="duration", descending=False, limit=20, offset=5)
    sql = """
    WITH m AS (
      SELECT id, created_at,
             CASE WHEN json_type(cost_info, '$.call_duration_seconds') IN ('UBIGINT','BIGINT','DOUBLE')
                  THEN CAST(cost_info ->> '$.call_duration_seconds' AS DOUBLE) END AS duration_seconds
      FROM runs
      WHERE gathered_context ->> '$.mapped_call_disposition' IN ('XFER', 'NI') AND is_completed = true
        AND (contains(initial_context ->> '$.caller_number', '555') OR contains(initial_context ->> '$.called_number', '555'))),
    f AS (SELECT * FROM m WHERE duration_seconds >= 10 AND duration_seconds <= 200.5)
    SELECT id, created_at, duration_seconds,
           row_number() OVER (ORDER BY duration_seconds ASC NULLS LAST, id ASC) AS position,
           (SELECT count(*) FROM f) AS total
    FROM f QUALIFY position > 5 AND position <= 25
    """
    assert_same(df, duck, sql)


def test_search_tags_and_ids(spark, duck, sf_dir):
    from voxframe.plans.runs import search_runs

    df = search_runs(spark, sf_dir, tags=["user_speech"], workflow_id=1, start="2026-01-15", end="2026-03-01")
    sql = """
    WITH f AS (
      SELECT id, created_at FROM runs
      WHERE workflow_id = 1 AND list_contains(CAST(json_extract(gathered_context, '$.call_tags') AS VARCHAR[]), 'user_speech')
        AND created_at >= TIMESTAMPTZ '2026-01-15 00:00:00+00' AND created_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
    SELECT id, created_at, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position,
           (SELECT count(*) FROM f) AS total
    FROM f QUALIFY position <= 50
    """
    assert_same(df.drop("duration_seconds"), duck, sql)
