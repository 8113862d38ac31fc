-- Organization 1's active documents, newest first.
SELECT id, document_uuid, filename, processing_status, created_at,
       row_number() OVER (ORDER BY created_at DESC, id DESC) AS position
FROM kb_documents WHERE organization_id = 1 AND is_active
