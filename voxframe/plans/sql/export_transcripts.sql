-- Plain-text transcript per run.
WITH e AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'realtime_feedback_events'),
k AS (
  SELECT run_id, seq,
         COALESCE(TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ), TRY_CAST("timestamp" AS TIMESTAMPTZ)) AS t,
         CASE WHEN type = 'rtf-bot-text' THEN 'assistant' ELSE 'user' END AS speaker, payload ->> '$.text' AS text
  FROM e
  WHERE type = 'rtf-bot-text' OR (type = 'rtf-user-transcription' AND TRY_CAST(payload ->> '$.final' AS BOOLEAN)))
SELECT run_id,
       string_agg(CASE WHEN t IS NULL THEN '' ELSE '[' || strftime(timezone('UTC', t), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00] ' END
                  || speaker || ': ' || COALESCE(text, '') || chr(10), '' ORDER BY seq) AS transcript,
       CAST(count(*) AS INTEGER) AS lines
FROM k GROUP BY run_id
