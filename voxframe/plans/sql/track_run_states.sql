-- Carrier state per run from its status callbacks.
WITH e AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'telephony_status_callbacks'),
c AS (SELECT run_id, seq, payload ->> '$.status' AS status, TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ) AS ts,
             payload ->> '$.status' IN ('completed', 'failed', 'busy', 'no-answer', 'canceled', 'error') AS term FROM e),
g AS (
  SELECT run_id, arg_max(status, seq) AS last_status,
         arg_min(status, seq) FILTER (WHERE term) AS terminal_status,
         arg_min(ts, seq) FILTER (WHERE term) AS finished_at, count(DISTINCT seq) AS callbacks
  FROM c GROUP BY run_id)
SELECT *, CASE WHEN terminal_status IS NULL OR terminal_status = 'completed' THEN []::VARCHAR[]
               ELSE ['not_connected', 'telephony_' || terminal_status] END AS tags
FROM g
