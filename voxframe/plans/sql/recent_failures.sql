-- Latest 20 failed outcomes per campaign.
WITH
cb AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'telephony_status_callbacks'),
cbs AS (SELECT run_id, seq, payload ->> '$.status' AS status, TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ) AS ts,
               payload ->> '$.status' IN ('completed', 'failed', 'busy', 'no-answer', 'canceled', 'error') AS term FROM cb),
states AS (
  SELECT run_id, arg_max(status, seq) AS last_status, arg_min(status, seq) FILTER (WHERE term) AS terminal_status,
         arg_min(ts, seq) FILTER (WHERE term) AS finished_at
  FROM cbs GROUP BY run_id)
, o AS (SELECT r.campaign_id, r.id AS run_id, s.finished_at AS outcome_at, s.terminal_status AS reason
        FROM runs r JOIN states s ON s.run_id = r.id
        WHERE r.campaign_id IS NOT NULL AND s.terminal_status IN ('failed', 'error'))
SELECT campaign_id, run_id, outcome_at, reason,
       CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY outcome_at DESC NULLS LAST, run_id DESC) AS INTEGER) AS rank
FROM o QUALIFY rank <= 20
