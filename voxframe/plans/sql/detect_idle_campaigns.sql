-- Running campaigns with nothing queued or in flight, idle for an hour at 2026-04-15 00:00 UTC.
WITH
cb AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'telephony_status_callbacks'),
cbs AS (SELECT run_id, seq, payload ->> '$.status' AS status, TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ) AS ts,
               payload ->> '$.status' IN ('completed', 'failed', 'busy', 'no-answer', 'canceled', 'error') AS term FROM cb),
states AS (
  SELECT run_id, arg_max(status, seq) AS last_status, arg_min(status, seq) FILTER (WHERE term) AS terminal_status,
         arg_min(ts, seq) FILTER (WHERE term) AS finished_at
  FROM cbs GROUP BY run_id)
, act AS (
  SELECT campaign_id, created_at AS t FROM queued_runs UNION ALL
  SELECT campaign_id, processed_at FROM queued_runs UNION ALL
  SELECT campaign_id, created_at FROM runs WHERE campaign_id IS NOT NULL UNION ALL
  SELECT r.campaign_id, TRY_CAST(cbs.payload ->> '$.timestamp' AS TIMESTAMPTZ) FROM cb cbs JOIN runs r ON r.id = cbs.run_id
  WHERE r.campaign_id IS NOT NULL),
la AS (SELECT campaign_id, max(t) AS t FROM act GROUP BY 1),
c AS (
  SELECT c.id AS campaign_id, COALESCE(la.t, c.started_at) AS last_activity_at
  FROM campaigns c LEFT JOIN la ON la.campaign_id = c.id
  WHERE c.state = 'running'
    AND NOT EXISTS (SELECT 1 FROM queued_runs q WHERE q.campaign_id = c.id AND q.state IN ('queued', 'processing'))
    AND NOT EXISTS (SELECT 1 FROM runs r WHERE r.campaign_id = c.id AND r.state IN ('initialized', 'running')))
SELECT campaign_id, last_activity_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-15 00:00:00+00') - epoch_us(last_activity_at)) / 1000000) AS BIGINT) AS idle_seconds,
       (SELECT count(*) FROM queued_runs q WHERE q.campaign_id = c.campaign_id) AS total,
       (SELECT count(*) FROM queued_runs q WHERE q.campaign_id = c.campaign_id AND q.state = 'processed') AS processed
FROM c WHERE floor((epoch_us(TIMESTAMPTZ '2026-04-15 00:00:00+00') - epoch_us(last_activity_at)) / 1000000) >= 3600
