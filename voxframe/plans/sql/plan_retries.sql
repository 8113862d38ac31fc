-- Child attempts for busy, unanswered or voicemail outcomes under each campaign's retry settings.
WITH
cb AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'telephony_status_callbacks'),
cbs AS (SELECT run_id, seq, payload ->> '$.status' AS status, TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ) AS ts,
               payload ->> '$.status' IN ('completed', 'failed', 'busy', 'no-answer', 'canceled', 'error') AS term FROM cb),
states AS (
  SELECT run_id, arg_max(status, seq) AS last_status, arg_min(status, seq) FILTER (WHERE term) AS terminal_status,
         arg_min(ts, seq) FILTER (WHERE term) AS finished_at
  FROM cbs GROUP BY run_id)
, rr AS (
  SELECT queued_run_id, arg_max({'created_at': r.created_at, 'tags': CAST(json_extract(r.gathered_context, '$.call_tags') AS VARCHAR[]),
                                 'status': s.terminal_status, 'finished_at': s.finished_at}, (r.created_at, r.id)) AS x
  FROM runs r LEFT JOIN states s ON s.run_id = r.id WHERE r.queued_run_id IS NOT NULL GROUP BY queued_run_id),
oc AS (
  SELECT queued_run_id,
         CASE WHEN x.status = 'busy' THEN 'busy' WHEN x.status = 'no-answer' THEN 'no_answer'
              WHEN list_contains(x.tags, 'voicemail_detected') THEN 'voicemail' END AS reason,
         CASE WHEN x.status IN ('busy', 'no-answer') THEN x.finished_at
              WHEN list_contains(x.tags, 'voicemail_detected') THEN x.created_at END AS base_time
  FROM rr),
cfg AS (
  SELECT id AS campaign_id,
         COALESCE(TRY_CAST(retry_config ->> '$.enabled' AS BOOLEAN), true) AS enabled,
         COALESCE(TRY_CAST(retry_config ->> '$.max_retries' AS INTEGER), 1) AS max_retries,
         COALESCE(TRY_CAST(retry_config ->> '$.retry_delay_seconds' AS BIGINT), 120) AS delay,
         COALESCE(TRY_CAST(retry_config ->> '$.retry_on_busy' AS BOOLEAN), true) AS on_busy,
         COALESCE(TRY_CAST(retry_config ->> '$.retry_on_no_answer' AS BOOLEAN), true) AS on_no_answer,
         COALESCE(TRY_CAST(retry_config ->> '$.retry_on_voicemail' AS BOOLEAN), true) AS on_voicemail
  FROM campaigns)
SELECT q.campaign_id, q.id AS parent_queued_run_id, q.source_uuid || '_retry_' || CAST(q.retry_count + 1 AS VARCHAR) AS source_uuid,
       CAST(q.retry_count + 1 AS INTEGER) AS retry_count, oc.reason AS retry_reason,
       oc.base_time + to_seconds(cfg.delay) AS scheduled_for,
       map_concat(map_from_entries(list_filter(map_entries(CAST(CAST(q.context_variables AS JSON) AS MAP(VARCHAR, VARCHAR))),
                                               lambda e: e.key NOT IN ('is_retry', 'retry_attempt', 'retry_reason'))),
                  MAP {'is_retry': 'true', 'retry_attempt': CAST(q.retry_count + 1 AS VARCHAR), 'retry_reason': oc.reason}) AS context
FROM queued_runs q JOIN oc ON oc.queued_run_id = q.id JOIN cfg ON cfg.campaign_id = q.campaign_id
WHERE oc.reason IS NOT NULL AND cfg.enabled
  AND CASE oc.reason WHEN 'busy' THEN cfg.on_busy WHEN 'no_answer' THEN cfg.on_no_answer ELSE cfg.on_voicemail END
  AND q.retry_count < cfg.max_retries
  AND NOT EXISTS (SELECT 1 FROM queued_runs c WHERE c.parent_queued_run_id = q.id)
