-- Role-prefixed history per run: final user turns, bot text and named tool replies (unwrapped, cut at 2,000 characters).
WITH e AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'realtime_feedback_events'),
t AS (SELECT *, COALESCE(TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ), TRY_CAST("timestamp" AS TIMESTAMPTZ)) AS sort_time,
             payload ->> '$.function_name' AS own_name, payload ->> '$.tool_call_id' AS call_id,
             COALESCE(payload ->> '$.result', '') AS result FROM e),
p AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY sort_time ASC NULLS LAST, seq) AS position,
             CASE WHEN json_valid(result) THEN CAST(result AS JSON) END AS j FROM t),
n AS (
  SELECT *, COALESCE(own_name, CASE WHEN call_id IS NOT NULL THEN first_value(own_name IGNORE NULLS) OVER (
                PARTITION BY run_id, call_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) END, 'unknown') AS name,
         CASE WHEN json_type(j, '$.data') = 'VARCHAR' THEN j ->> '$.data'
              WHEN json_extract(j, '$.data') IS NOT NULL THEN CAST(json_extract(j, '$.data') AS VARCHAR)
              WHEN json_type(j) = 'OBJECT' THEN CAST(json_merge_patch(j, '{"status": null, "status_code": null}') AS VARCHAR)
              ELSE result END AS reply
  FROM p),
l AS (
  SELECT run_id, position,
         CASE WHEN type = 'rtf-user-transcription' AND TRY_CAST(payload ->> '$.final' AS BOOLEAN) THEN 'user: ' || (payload ->> '$.text')
              WHEN type = 'rtf-bot-text' THEN 'assistant: ' || (payload ->> '$.text')
              WHEN type = 'rtf-function-call-end' AND NOT starts_with(lower(name), 'transition')
                THEN 'tool ' || name || ': ' || substr(reply, 1, 2000) || CASE WHEN length(reply) > 2000 THEN '...(truncated)' ELSE '' END
         END AS line
  FROM n)
SELECT run_id, string_agg(line, chr(10) ORDER BY position) AS history, count(*) AS messages
FROM l WHERE line IS NOT NULL GROUP BY run_id
