-- Runs with workflow (inner) and organization (left).
SELECT r.id AS run_id, r.created_at, r.workflow_id, w.name AS workflow_name, w.user_id,
       w.organization_id, o.name AS organization_name
FROM runs r JOIN workflows w ON w.id = r.workflow_id
LEFT JOIN organizations o ON o.id = w.organization_id
