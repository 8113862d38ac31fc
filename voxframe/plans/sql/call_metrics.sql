-- Speech turns, latency and first-byte time per run and per node.
WITH e AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'realtime_feedback_events'),
s AS (
  SELECT run_id, type, turn, TRY_CAST(payload ->> '$.latency_seconds' AS DOUBLE) AS lat,
         TRY_CAST(payload ->> '$.ttfb_seconds' AS DOUBLE) AS ttfb,
         COALESCE(last_value(CASE WHEN type = 'rtf-node-transition' THEN node_id END IGNORE NULLS)
                  OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), node_id) AS node_id
  FROM e)
SELECT run_id, 'run' AS level, NULL AS node_id,
       count(DISTINCT CASE WHEN type = 'rtf-user-transcription' THEN COALESCE(turn, 0) END) AS speech_turns,
       round_even(avg(lat) FILTER (WHERE type = 'rtf-user-bot-latency'), 2) AS avg_latency_s,
       round_even(max(lat) FILTER (WHERE type = 'rtf-user-bot-latency'), 2) AS max_latency_s,
       round_even(avg(ttfb) FILTER (WHERE type = 'rtf-ttfb-metric'), 2) AS avg_ttfb_s
FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'node', node_id,
       count(DISTINCT CASE WHEN type = 'rtf-user-transcription' THEN COALESCE(turn, 0) END),
       round_even(avg(lat) FILTER (WHERE type = 'rtf-user-bot-latency'), 2),
       round_even(max(lat) FILTER (WHERE type = 'rtf-user-bot-latency'), 2),
       round_even(avg(ttfb) FILTER (WHERE type = 'rtf-ttfb-metric'), 2)
FROM s GROUP BY run_id, node_id
