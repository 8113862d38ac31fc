-- Completed runs of each workflow's graph versions side by side.
WITH r AS (
  SELECT id, workflow_id, definition_id, created_at, gathered_context ->> '$.mapped_call_disposition' AS disposition,
         CASE WHEN json_type(cost_info, '$.call_duration_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(cost_info ->> '$.call_duration_seconds' AS DOUBLE) END AS seconds,
         CASE WHEN json_type(cost_info, '$.total_cost_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(cost_info ->> '$.total_cost_usd' AS DOUBLE) END AS usd
  FROM runs WHERE is_completed),
q AS (SELECT workflow_id, definition_id, unnest(CAST(json_extract(annotations, '$.qa_results') AS JSON[])) AS q FROM runs WHERE is_completed),
s AS (SELECT workflow_id, definition_id, avg(CASE WHEN json_type(q, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(q ->> '$.score' AS DOUBLE) END) AS mean_score FROM q GROUP BY ALL),
g AS (
  SELECT workflow_id, definition_id, count(*) AS runs, count(*) FILTER (WHERE disposition = 'XFER') / count(*) AS transfer_share,
         median(seconds) AS median_seconds, avg(usd) AS mean_usd, min(created_at) AS first_run_at, max(created_at) AS last_run_at
  FROM r GROUP BY ALL)
SELECT g.*, d.version_number, s.mean_score
FROM g LEFT JOIN definitions d ON d.id = g.definition_id
LEFT JOIN s ON s.workflow_id = g.workflow_id AND s.definition_id IS NOT DISTINCT FROM g.definition_id
