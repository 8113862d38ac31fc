-- Each campaign contact's attempts, calls and the outcome of its last call.
WITH RECURSIVE walk(id, cur, parent, depth) AS (
  SELECT id, id, parent_queued_run_id, 0 FROM queued_runs
  UNION ALL
  SELECT w.id, q.id, q.parent_queued_run_id, w.depth + 1
  FROM walk w JOIN queued_runs q ON q.id = w.parent
  WHERE w.depth < 1000),
ends AS (
  SELECT w.id, w.cur, w.parent, w.depth FROM walk w
  WHERE w.parent IS NULL OR NOT EXISTS (SELECT 1 FROM queued_runs q WHERE q.id = w.parent)),
a AS (SELECT id, cur AS root_id FROM ends),
cb AS (SELECT DISTINCT ON (run_id, log, seq) run_id, seq, payload ->> '$.status' AS status FROM run_logs WHERE log = 'telephony_status_callbacks'),
st AS (SELECT run_id, arg_min(status, seq) AS outcome FROM cb
       WHERE status IN ('completed', 'failed', 'busy', 'no-answer', 'canceled', 'error') GROUP BY run_id),
r AS (SELECT a.root_id, r.id, r.created_at, r.gathered_context AS g,
             CASE WHEN json_type(r.usage_info, '$.call_duration_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(r.usage_info ->> '$.call_duration_seconds' AS DOUBLE) END AS seconds
      FROM runs r JOIN a ON a.id = r.queued_run_id),
c AS (SELECT root_id, count(*) AS calls, COALESCE(sum(seconds), 0) AS talk_seconds FROM r GROUP BY root_id),
l AS (SELECT DISTINCT ON (root_id) root_id, id, g FROM r ORDER BY root_id, created_at DESC, id DESC)
SELECT q.campaign_id, q.id AS root_queued_run_id, q.source_uuid, q.context_variables ->> '$.phone_number' AS phone_number,
       n.attempts, COALESCE(c.calls, 0) AS calls, COALESCE(c.talk_seconds, 0.0) AS talk_seconds, l.id AS last_run_id, st.outcome,
       l.g ->> '$.mapped_call_disposition' AS disposition,
       map_from_entries(list_transform(COALESCE(json_keys(l.g, '$.extracted_variables'), []),
         lambda k: (k, json_extract(l.g, '$.extracted_variables') ->> k))) AS variables
FROM (SELECT root_id, count(*) AS attempts FROM a GROUP BY root_id) n
JOIN queued_runs q ON q.id = n.root_id JOIN campaigns k ON k.id = q.campaign_id
LEFT JOIN c ON c.root_id = q.id LEFT JOIN l ON l.root_id = q.id LEFT JOIN st ON st.run_id = l.id
