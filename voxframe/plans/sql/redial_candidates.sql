-- Campaign 1 contacts whose latest run in the retry tree carries a selected tag.
WITH RECURSIVE tree(id, root) AS (
  SELECT id, id FROM queued_runs WHERE parent_queued_run_id IS NULL
  UNION ALL
  SELECT q.id, t.root FROM queued_runs q JOIN tree t ON q.parent_queued_run_id = t.id),
r AS (
  SELECT t.root, arg_max({'run_id': r.id, 'tags': CAST(json_extract(r.gathered_context, '$.call_tags') AS VARCHAR[])},
                         (r.created_at, r.id)) AS l
  FROM runs r JOIN tree t ON t.id = r.queued_run_id GROUP BY t.root)
SELECT q.id AS root_queued_run_id, q.source_uuid, r.l.run_id AS latest_run_id,
       CAST(CAST(q.context_variables AS JSON) AS MAP(VARCHAR, VARCHAR)) AS context
FROM r JOIN queued_runs q ON q.id = r.root
WHERE q.campaign_id = 1
  AND len(list_intersect(r.l.tags, ['voicemail_detected', 'telephony_no-answer', 'telephony_busy'])) > 0
