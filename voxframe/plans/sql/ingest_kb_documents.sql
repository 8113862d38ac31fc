-- Document gate: MIME type by extension, too large, duplicate or accepted.
WITH c AS (SELECT organization_id, file_hash, arg_min({'id': id, 'uuid': document_uuid}, (created_at, id)) AS c
           FROM kb_documents WHERE is_active GROUP BY 1, 2),
d AS (SELECT d.*, CASE WHEN c.c.id IS NOT NULL AND c.c.id <> d.id THEN c.c.uuid END AS duplicate_of,
             lower(regexp_extract(d.filename, '(\.[^./\\]*)$', 1)) AS ext
      FROM kb_documents d LEFT JOIN c ON c.organization_id = d.organization_id AND c.file_hash = d.file_hash)
SELECT id, organization_id,
       CASE ext WHEN '.pdf' THEN 'application/pdf'
                WHEN '.docx' THEN 'application/vnd.openxmlformats-officedocument.wordprocessingml.document'
                WHEN '.doc' THEN 'application/msword' WHEN '.txt' THEN 'text/plain' WHEN '.json' THEN 'application/json'
                WHEN '.html' THEN 'text/html' WHEN '.md' THEN 'text/markdown' ELSE 'application/octet-stream' END AS mime_type,
       CASE WHEN file_size_bytes > 5242880 OR duplicate_of IS NOT NULL THEN 'failed' ELSE 'accepted' END AS status,
       CASE WHEN file_size_bytes > 5242880 THEN 'too_large' WHEN duplicate_of IS NOT NULL THEN 'duplicate' END AS reason,
       duplicate_of
FROM d
