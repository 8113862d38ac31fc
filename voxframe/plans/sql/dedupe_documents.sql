-- Duplicates of the earliest active document per organization and file hash.
WITH c AS (SELECT organization_id, file_hash, arg_min({'id': id, 'uuid': document_uuid}, (created_at, id)) AS c
           FROM kb_documents WHERE is_active GROUP BY 1, 2)
SELECT d.id, d.organization_id, d.file_hash, c.c.id AS canonical_id, c.c.uuid AS duplicate_of
FROM kb_documents d JOIN c ON c.organization_id = d.organization_id AND c.file_hash = d.file_hash
WHERE d.id <> c.c.id
