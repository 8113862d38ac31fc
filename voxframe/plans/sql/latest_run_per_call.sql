-- Newest run per carrier call id and newest campaign per organization.
SELECT 'call' AS kind, gathered_context ->> '$.call_id' AS key, arg_max(id, (created_at, id)) AS id
FROM runs WHERE gathered_context ->> '$.call_id' IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'campaign', CAST(organization_id AS VARCHAR), arg_max(id, (created_at, id))
FROM campaigns WHERE organization_id IS NOT NULL GROUP BY organization_id
