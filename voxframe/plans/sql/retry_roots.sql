-- Root and depth of every attempt by walking parent links.
WITH RECURSIVE walk(id, cur, parent, depth) AS (
  SELECT id, id, parent_queued_run_id, 0 FROM queued_runs
  UNION ALL
  SELECT w.id, q.id, q.parent_queued_run_id, w.depth + 1
  FROM walk w JOIN queued_runs q ON q.id = w.parent
  WHERE w.depth < 1000),
ends AS (
  SELECT w.id, w.cur, w.parent, w.depth FROM walk w
  WHERE w.parent IS NULL OR NOT EXISTS (SELECT 1 FROM queued_runs q WHERE q.id = w.parent))
SELECT q.id, q.campaign_id, e.cur AS root_id, CAST(e.depth AS INTEGER) AS depth,
       CASE WHEN e.id IS NULL THEN true ELSE e.parent IS NOT NULL END AS broken
FROM queued_runs q LEFT JOIN ends e ON e.id = q.id
