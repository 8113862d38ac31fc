-- Percent processed and runs whose last callback failed, was busy or unanswered.
WITH
cb AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'telephony_status_callbacks'),
cbs AS (SELECT run_id, seq, payload ->> '$.status' AS status, TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ) AS ts,
               payload ->> '$.status' IN ('completed', 'failed', 'busy', 'no-answer', 'canceled', 'error') AS term FROM cb),
states AS (
  SELECT run_id, arg_max(status, seq) AS last_status, arg_min(status, seq) FILTER (WHERE term) AS terminal_status,
         arg_min(ts, seq) FILTER (WHERE term) AS finished_at
  FROM cbs GROUP BY run_id)
, q AS (SELECT campaign_id, count(*) AS total, count(*) FILTER (WHERE state = 'processed') AS processed FROM queued_runs GROUP BY 1),
f AS (SELECT r.campaign_id, count(*) FILTER (WHERE s.last_status IN ('failed', 'busy', 'no-answer')) AS failed_calls
      FROM runs r JOIN states s ON s.run_id = r.id WHERE r.campaign_id IS NOT NULL GROUP BY 1)
SELECT c.id AS campaign_id, COALESCE(q.total, 0) AS total, COALESCE(q.processed, 0) AS processed,
       CASE WHEN COALESCE(q.total, 0) = 0 THEN 0.0 ELSE q.processed / q.total * 100 END AS percent_processed,
       COALESCE(f.failed_calls, 0) AS failed_calls
FROM campaigns c LEFT JOIN q ON q.campaign_id = c.id LEFT JOIN f ON f.campaign_id = c.id
