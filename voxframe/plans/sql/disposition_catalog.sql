-- Distinct non-empty disposition codes per workflow in first-seen order.
WITH c AS (
  SELECT workflow_id, gathered_context ->> '$.call_disposition' AS code, min(created_at) AS first_at
  FROM runs
  WHERE json_type(gathered_context, '$.call_disposition') = 'VARCHAR'
    AND regexp_replace(gathered_context ->> '$.call_disposition', '^\s+|\s+$', '', 'g') <> ''
  GROUP BY 1, 2)
SELECT workflow_id, list(code ORDER BY first_at, code) AS codes FROM c GROUP BY workflow_id
