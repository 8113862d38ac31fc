-- Sorted tag set of every completed run.
WITH
cb AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'telephony_status_callbacks'),
cbs AS (SELECT run_id, seq, payload ->> '$.status' AS status, TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ) AS ts,
               payload ->> '$.status' IN ('completed', 'failed', 'busy', 'no-answer', 'canceled', 'error') AS term FROM cb),
states AS (
  SELECT run_id, arg_max(status, seq) AS last_status, arg_min(status, seq) FILTER (WHERE term) AS terminal_status,
         arg_min(ts, seq) FILTER (WHERE term) AS finished_at
  FROM cbs GROUP BY run_id)
, sp AS (SELECT DISTINCT run_id FROM run_logs WHERE log = 'realtime_feedback_events' AND type = 'rtf-user-transcription'
         AND TRY_CAST(payload ->> '$.final' AS BOOLEAN)),
g AS (
  SELECT r.id, r.gathered_context AS g, q.retry_count, q.retry_reason,
         CASE WHEN r.id IN (SELECT run_id FROM sp) THEN ['user_speech'] ELSE [] END AS speech,
         CASE WHEN s.terminal_status IS NOT NULL AND s.terminal_status <> 'completed'
              THEN ['not_connected', 'telephony_' || s.terminal_status] ELSE [] END AS carrier
  FROM runs r LEFT JOIN states s ON s.run_id = r.id LEFT JOIN queued_runs q ON q.id = r.queued_run_id
  WHERE r.state = 'completed'),
k AS (
  SELECT id, list_transform(list_filter(map_entries(CAST(CAST(g AS JSON) AS MAP(VARCHAR, VARCHAR))),
                                        lambda e: starts_with(e.key, 'tag_') AND e.value IS NOT NULL AND e.value <> ''), lambda e: e.value) AS tagv
  FROM g)
SELECT g.id AS run_id,
       list_sort(list_distinct(list_filter(flatten([
         COALESCE(CAST(json_extract(g.g, '$.call_tags') AS VARCHAR[]), []),
         CASE WHEN json_type(g.g, '$.call_disposition') = 'VARCHAR' AND g.g ->> '$.call_disposition' <> '' THEN [g.g ->> '$.call_disposition'] ELSE [] END,
         g.speech, k.tagv, g.carrier,
         CASE WHEN g.retry_count > 0 AND g.retry_reason IS NOT NULL THEN ['retry', 'retry_reason_' || g.retry_reason] ELSE [] END
       ]), lambda x: x IS NOT NULL))) AS tags
FROM g JOIN k ON k.id = g.id
