-- Usage counters per run, service and usage key.
WITH base AS (SELECT id, usage_info FROM runs WHERE json_valid(usage_info)),
e AS (
  SELECT id, 'llm' AS service, unnest(map_entries(CAST(json_extract(usage_info, '$.llm') AS MAP(VARCHAR, JSON)))) AS kv FROM base
  UNION ALL
  SELECT id, 'tts', unnest(map_entries(CAST(json_extract(usage_info, '$.tts') AS MAP(VARCHAR, JSON)))) FROM base
  UNION ALL
  SELECT id, 'stt', unnest(map_entries(CAST(json_extract(usage_info, '$.stt') AS MAP(VARCHAR, JSON)))) FROM base)
SELECT id AS run_id, service,
       CASE WHEN strpos(kv.key, '|||') > 0 THEN substr(kv.key, 1, strpos(kv.key, '|||') - 1) ELSE kv.key END AS processor,
       CASE WHEN strpos(kv.key, '|||') > 0 THEN substr(kv.key, strpos(kv.key, '|||') + 3) ELSE 'unknown' END AS model,
       CASE WHEN service = 'llm' THEN COALESCE(CAST(kv.value ->> '$.prompt_tokens' AS BIGINT), 0) ELSE 0 END AS prompt_tokens,
       CASE WHEN service = 'llm' THEN COALESCE(CAST(kv.value ->> '$.completion_tokens' AS BIGINT), 0) ELSE 0 END AS completion_tokens,
       CASE WHEN service = 'llm' THEN COALESCE(CAST(kv.value ->> '$.total_tokens' AS BIGINT), 0) ELSE 0 END AS total_tokens,
       CASE WHEN service = 'llm' THEN COALESCE(CAST(kv.value ->> '$.cache_read_input_tokens' AS BIGINT), 0) ELSE 0 END AS cache_read_input_tokens,
       CASE WHEN service = 'llm' THEN COALESCE(CAST(kv.value ->> '$.cache_creation_input_tokens' AS BIGINT), 0) ELSE 0 END AS cache_creation_input_tokens,
       CASE WHEN service = 'tts' THEN COALESCE(TRY_CAST(kv.value ->> '$' AS DOUBLE), 0) ELSE 0 END AS characters,
       CASE WHEN service = 'stt' THEN COALESCE(TRY_CAST(kv.value ->> '$' AS DOUBLE), 0) ELSE 0 END AS seconds
FROM e
