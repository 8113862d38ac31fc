-- Embedding spend per organization and model.
WITH c AS (SELECT organization_id, embedding_model, sum(token_count) AS chunk_tokens FROM kb_chunks GROUP BY 1, 2),
q AS (SELECT organization_id, embedding_model,
             sum(len(regexp_extract_all(query_text, '\S+'))) AS query_tokens FROM kb_queries GROUP BY 1, 2),
b AS (SELECT COALESCE(c.organization_id, q.organization_id) AS organization_id,
             COALESCE(c.embedding_model, q.embedding_model) AS embedding_model,
             COALESCE(chunk_tokens, 0) AS chunk_tokens, COALESCE(query_tokens, 0) AS query_tokens
      FROM c FULL JOIN q ON c.organization_id = q.organization_id AND c.embedding_model = q.embedding_model),
m AS (SELECT model, arg_min(CAST(input_price AS DOUBLE) / per_units, (provider_rank, provider)) AS rate
      FROM prices WHERE service = 'embedding' GROUP BY model),
f AS (SELECT CAST(input_price AS DOUBLE) / per_units AS rate FROM prices
      WHERE service = 'embedding' AND provider = 'default' AND model = 'default')
SELECT b.organization_id, b.embedding_model, b.chunk_tokens, b.query_tokens,
       (b.chunk_tokens + b.query_tokens) * COALESCE(m.rate, (SELECT rate FROM f)) AS cost_usd
FROM b LEFT JOIN m ON m.model = b.embedding_model
