-- Funnel per campaign.
WITH
cb AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'telephony_status_callbacks'),
cbs AS (SELECT run_id, seq, payload ->> '$.status' AS status, TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ) AS ts,
               payload ->> '$.status' IN ('completed', 'failed', 'busy', 'no-answer', 'canceled', 'error') AS term FROM cb),
states AS (
  SELECT run_id, arg_max(status, seq) AS last_status, arg_min(status, seq) FILTER (WHERE term) AS terminal_status,
         arg_min(ts, seq) FILTER (WHERE term) AS finished_at
  FROM cbs GROUP BY run_id)
, q AS (SELECT campaign_id, count(*) FILTER (WHERE retry_count = 0) AS contacts, count(*) AS attempts,
               count(*) FILTER (WHERE retry_count > 0) AS retried FROM queued_runs GROUP BY 1),
r AS (SELECT r.campaign_id, count(*) AS runs,
             count(*) FILTER (WHERE s.terminal_status = 'completed') AS connected,
             count(*) FILTER (WHERE s.terminal_status = 'busy') AS busy,
             count(*) FILTER (WHERE s.terminal_status = 'no-answer') AS no_answer,
             count(*) FILTER (WHERE s.terminal_status IN ('failed', 'error')) AS failed,
             count(*) FILTER (WHERE r.gathered_context ->> '$.mapped_call_disposition' = 'XFER') AS xfer
      FROM runs r LEFT JOIN states s ON s.run_id = r.id WHERE r.campaign_id IS NOT NULL GROUP BY 1)
SELECT c.id AS campaign_id, COALESCE(contacts, 0) AS contacts, COALESCE(attempts, 0) AS attempts, COALESCE(runs, 0) AS runs,
       COALESCE(connected, 0) AS connected, COALESCE(busy, 0) AS busy, COALESCE(no_answer, 0) AS no_answer,
       COALESCE(failed, 0) AS failed, COALESCE(retried, 0) AS retried, COALESCE(xfer, 0) AS xfer
FROM campaigns c LEFT JOIN q ON q.campaign_id = c.id LEFT JOIN r ON r.campaign_id = c.id
