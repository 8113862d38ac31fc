-- Exact cosine top-5 chunks per query within its organization and embedding model.
WITH c AS (
  SELECT ch.id AS chunk_id, ch.document_id, d.document_uuid, ch.organization_id, ch.embedding_model,
         CAST(ch.embedding AS DOUBLE[]) AS v
  FROM kb_chunks ch JOIN kb_documents d ON d.id = ch.document_id
  WHERE d.is_active AND d.processing_status = 'completed'),
q AS (SELECT query_id, organization_id, embedding_model, document_uuids, CAST(embedding AS DOUBLE[]) AS v FROM kb_queries),
s AS (
  SELECT q.query_id, c.chunk_id, c.document_id,
         list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) AS similarity
  FROM q JOIN c ON c.organization_id = q.organization_id AND c.embedding_model = q.embedding_model
  WHERE list_dot_product(q.v, q.v) > 0 AND list_dot_product(c.v, c.v) > 0
    AND (q.document_uuids IS NULL OR list_contains(q.document_uuids, c.document_uuid)))
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 6) DESC, chunk_id) AS INTEGER) AS rank,
       chunk_id, document_id, similarity
FROM s QUALIFY rank <= 5
