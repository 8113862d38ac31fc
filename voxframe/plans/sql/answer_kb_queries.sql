-- Context passages per query: requested full documents, then the top 3 chunks.
WITH
c AS (
  SELECT ch.id AS chunk_id, ch.document_id, d.document_uuid, ch.organization_id, ch.embedding_model,
         CAST(ch.embedding AS DOUBLE[]) AS v, COALESCE(ch.contextualized_text, ch.chunk_text) AS text, d.filename
  FROM kb_chunks ch JOIN kb_documents d ON d.id = ch.document_id
  WHERE d.is_active AND d.processing_status = 'completed'),
q AS (SELECT query_id, organization_id, embedding_model, document_uuids, CAST(embedding AS DOUBLE[]) AS v FROM kb_queries),
s AS (
  SELECT q.query_id, c.chunk_id, c.document_id, c.filename, c.text,
         list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) AS similarity
  FROM q JOIN c ON c.organization_id = q.organization_id AND c.embedding_model = q.embedding_model
  WHERE list_dot_product(q.v, q.v) > 0 AND list_dot_product(c.v, c.v) > 0
    AND (q.document_uuids IS NULL OR list_contains(q.document_uuids, c.document_uuid))),
top AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 6) DESC, chunk_id) AS r FROM s QUALIFY r <= 3),
full_docs AS (
  SELECT DISTINCT q.query_id, d.id AS document_id, d.filename, d.full_text
  FROM kb_queries q, unnest(q.document_uuids) u(uuid)
  JOIN kb_documents d ON d.document_uuid = u.uuid AND d.organization_id = q.organization_id
  WHERE q.document_uuids IS NOT NULL AND d.processing_status = 'completed' AND d.is_active
    AND d.retrieval_mode = 'full_document' AND d.full_text IS NOT NULL),
rows_ AS (
  SELECT query_id, 0 AS grp, document_id AS ord, document_id, CAST(NULL AS BIGINT) AS chunk_id, filename, full_text AS text, 1.0 AS similarity FROM full_docs
  UNION ALL
  SELECT query_id, 1, r, document_id, chunk_id, filename, text, round_even(similarity, 4) FROM top),
answers AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY grp, ord) AS INTEGER) AS rank,
         document_id, chunk_id, filename, text, similarity FROM rows_)
SELECT * FROM answers
