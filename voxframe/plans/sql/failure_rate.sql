-- Breaker counts at every terminal outcome of campaigns with a breaker.
WITH
cb AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'telephony_status_callbacks'),
cbs AS (SELECT run_id, seq, payload ->> '$.status' AS status, TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ) AS ts,
               payload ->> '$.status' IN ('completed', 'failed', 'busy', 'no-answer', 'canceled', 'error') AS term FROM cb),
states AS (
  SELECT run_id, arg_max(status, seq) AS last_status, arg_min(status, seq) FILTER (WHERE term) AS terminal_status,
         arg_min(ts, seq) FILTER (WHERE term) AS finished_at
  FROM cbs GROUP BY run_id)
,
bs AS (
  SELECT id AS campaign_id,
         COALESCE(CAST(orchestrator_metadata ->> '$.circuit_breaker.failure_threshold' AS DOUBLE), 0.5) AS threshold,
         COALESCE(CAST(orchestrator_metadata ->> '$.circuit_breaker.window_seconds' AS BIGINT), 120) AS window_s,
         COALESCE(CAST(orchestrator_metadata ->> '$.circuit_breaker.min_calls_in_window' AS BIGINT), 5) AS min_calls
  FROM campaigns
  WHERE json_type(orchestrator_metadata, '$.circuit_breaker') IS NOT NULL
    AND COALESCE(TRY_CAST(orchestrator_metadata ->> '$.circuit_breaker.enabled' AS BOOLEAN), false)),
o AS (SELECT r.campaign_id, r.id AS run_id, s.finished_at AS outcome_at, s.terminal_status AS status
      FROM runs r JOIN states s ON s.run_id = r.id
      WHERE r.campaign_id IS NOT NULL AND s.terminal_status IS NOT NULL AND s.finished_at IS NOT NULL),
fr AS (
  SELECT a.campaign_id, a.run_id, a.outcome_at, a.status, count(*) AS calls,
         count(*) FILTER (WHERE b.status IN ('failed', 'error')) AS failures,
         count(*) >= any_value(bs.min_calls) AND count(*) FILTER (WHERE b.status IN ('failed', 'error')) / count(*) >= any_value(bs.threshold) AS tripped
  FROM o a JOIN bs ON bs.campaign_id = a.campaign_id
  JOIN o b ON b.campaign_id = a.campaign_id AND b.outcome_at <= a.outcome_at
   AND epoch_us(b.outcome_at) > epoch_us(a.outcome_at) - bs.window_s * 1000000
  GROUP BY a.campaign_id, a.run_id, a.outcome_at, a.status)
SELECT * FROM fr
