-- Simultaneous campaign calls per organization at each call start.
WITH
cb AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'telephony_status_callbacks'),
cbs AS (SELECT run_id, seq, payload ->> '$.status' AS status, TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ) AS ts,
               payload ->> '$.status' IN ('completed', 'failed', 'busy', 'no-answer', 'canceled', 'error') AS term FROM cb),
states AS (
  SELECT run_id, arg_max(status, seq) AS last_status, arg_min(status, seq) FILTER (WHERE term) AS terminal_status,
         arg_min(ts, seq) FILTER (WHERE term) AS finished_at
  FROM cbs GROUP BY run_id)
, r AS (
  SELECT r.id AS run_id, c.organization_id, r.created_at,
         CASE WHEN s.finished_at IS NULL THEN r.created_at + INTERVAL 1200 SECOND
              ELSE least(s.finished_at, r.created_at + INTERVAL 1200 SECOND) END AS end_at,
         least(COALESCE(CAST(c.orchestrator_metadata ->> '$.max_concurrency' AS INTEGER), 2), COALESCE(o.concurrent_call_limit, 2)) AS max_active
  FROM runs r JOIN campaigns c ON c.id = r.campaign_id
  LEFT JOIN states s ON s.run_id = r.id LEFT JOIN organizations o ON o.id = c.organization_id)
SELECT a.run_id, a.organization_id, a.created_at, count(*) AS active, CAST(a.max_active AS INTEGER) AS max_active,
       count(*) > a.max_active AS over_limit
FROM r a JOIN r b ON b.organization_id = a.organization_id AND b.created_at <= a.created_at AND b.end_at > a.created_at
GROUP BY a.run_id, a.organization_id, a.created_at, a.max_active
