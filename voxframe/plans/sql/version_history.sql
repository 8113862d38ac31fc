-- Non-legacy versions per workflow with position, draft/published flags and next number.
WITH h AS (SELECT *, max(version_number) OVER (PARTITION BY workflow_id) AS highest FROM definitions),
d AS (SELECT * FROM h WHERE status IS NOT NULL AND version_number IS NOT NULL)
SELECT id AS definition_id, workflow_id, version_number, status,
       row_number() OVER (PARTITION BY workflow_id ORDER BY version_number DESC, id DESC) AS position,
       status = 'draft' AND row_number() OVER (PARTITION BY workflow_id, status ORDER BY version_number DESC, id DESC) = 1 AS is_draft,
       status = 'published' AND row_number() OVER (PARTITION BY workflow_id, status ORDER BY version_number DESC, id DESC) = 1 AS is_published,
       highest + 1 AS next_version
FROM d
