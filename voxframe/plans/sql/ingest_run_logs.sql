-- Typed log entries, redelivered copies once.
WITH e AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs)
SELECT run_id, log, seq, type,
       COALESCE(TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ), TRY_CAST("timestamp" AS TIMESTAMPTZ)) AS event_time,
       turn, node_id, payload ->> '$.text' AS text, TRY_CAST(payload ->> '$.final' AS BOOLEAN) AS final,
       payload ->> '$.status' AS status, payload ->> '$.call_id' AS call_id,
       payload ->> '$.function_name' AS function_name, payload ->> '$.tool_call_id' AS tool_call_id,
       TRY_CAST(payload ->> '$.ttfb_seconds' AS DOUBLE) AS ttfb_seconds,
       TRY_CAST(payload ->> '$.latency_seconds' AS DOUBLE) AS latency_seconds
FROM e
