-- Call list at 2026-02-16 10:00 UTC, 10 per campaign, seed 0.
WITH c AS (
  SELECT id, json_extract(orchestrator_metadata, '$.schedule_config') AS sc FROM campaigns WHERE state = 'running'),
w AS (
  SELECT id, sc, COALESCE(sc ->> '$.timezone', 'UTC') AS tz,
         CAST(json_extract(sc, '$.slots') AS STRUCT(day_of_week INTEGER, start_time VARCHAR, end_time VARCHAR)[]) AS slots,
         timezone(CASE WHEN COALESCE(sc ->> '$.timezone', 'UTC') IN (SELECT name FROM pg_timezone_names()) THEN COALESCE(sc ->> '$.timezone', 'UTC') ELSE 'UTC' END, TIMESTAMPTZ '2026-02-16 10:00:00+00') AS lt
  FROM c),
ok AS (
  SELECT id FROM w
  WHERE sc IS NULL OR json_type(sc) = 'NULL' OR NOT COALESCE(TRY_CAST(sc ->> '$.enabled' AS BOOLEAN), false)
     OR slots IS NULL OR len(slots) = 0 OR tz NOT IN (SELECT name FROM pg_timezone_names())
     OR len(list_filter(slots, lambda s: s.day_of_week = (isodow(lt) - 1)
                               AND s.start_time <= strftime(lt, '%H:%M')
                               AND strftime(lt, '%H:%M') < s.end_time)) > 0),
cand AS (
  SELECT q.campaign_id, q.id, q.scheduled_for IS NOT NULL AS is_retry, q.scheduled_for
  FROM queued_runs q JOIN ok ON ok.id = q.campaign_id
  WHERE q.state = 'queued' AND (q.scheduled_for IS NULL OR q.scheduled_for <= TIMESTAMPTZ '2026-02-16 10:00:00+00'))
SELECT campaign_id, id AS queued_run_id,
       CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY CASE WHEN is_retry THEN 0 ELSE 1 END, scheduled_for,
            CASE WHEN is_retry THEN '' ELSE md5('0:' || CAST(id AS VARCHAR)) END, id) AS INTEGER) AS rank,
       is_retry
FROM cand QUALIFY rank <= 10
