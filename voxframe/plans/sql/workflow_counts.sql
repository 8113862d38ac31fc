-- Workflows per status and total, active workflows per folder, runs per workflow.
SELECT 'status' AS kind, organization_id, status AS value, count(*) AS count FROM workflows GROUP BY 2, 3
UNION ALL
SELECT 'status', organization_id, 'all', count(*) FROM workflows GROUP BY 2
UNION ALL
SELECT 'folder', organization_id, CAST(folder_id AS VARCHAR), count(*)
FROM workflows WHERE status = 'active' AND folder_id IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'runs', w.organization_id, CAST(w.id AS VARCHAR), count(r.id)
FROM workflows w LEFT JOIN runs r ON r.workflow_id = w.id GROUP BY 2, 3
