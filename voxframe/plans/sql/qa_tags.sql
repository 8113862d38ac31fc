-- Sorted distinct QA tags per run.
WITH res AS (
  SELECT id, unnest(CAST(json_extract(annotations, '$.qa_results') AS JSON[])) AS r FROM runs),
t AS (
  SELECT id, unnest(CAST(json_extract(r, '$.tags') AS JSON[])) AS e FROM res),
v AS (
  SELECT id, CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$'
                  WHEN json_type(e, '$.tag') = 'VARCHAR' THEN e ->> '$.tag' END AS tag FROM t)
SELECT id AS run_id, list_sort(list(DISTINCT tag)) AS tags
FROM v WHERE tag IS NOT NULL AND tag <> '' GROUP BY id
