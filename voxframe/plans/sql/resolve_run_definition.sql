-- Definition per run without drafts: released, else highest-id current, else none.
WITH cur AS (SELECT workflow_id, max(id) AS current_id FROM definitions WHERE is_current GROUP BY 1)
SELECT r.id AS run_id, r.workflow_id, COALESCE(w.released_definition_id, cur.current_id) AS definition_id,
       CASE WHEN w.released_definition_id IS NOT NULL THEN 'released'
            WHEN cur.current_id IS NOT NULL THEN 'current' ELSE 'none' END AS source
FROM runs r JOIN workflows w ON w.id = r.workflow_id LEFT JOIN cur ON cur.workflow_id = w.id
