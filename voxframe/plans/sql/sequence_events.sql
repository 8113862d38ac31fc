-- Feedback events ordered by time, with running turn and current node.
WITH e AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'realtime_feedback_events'),
t AS (SELECT *, COALESCE(TRY_CAST(payload ->> '$.timestamp' AS TIMESTAMPTZ), TRY_CAST("timestamp" AS TIMESTAMPTZ)) AS sort_time FROM e)
SELECT run_id, seq,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY sort_time ASC NULLS LAST, seq) AS INTEGER) AS position,
       sort_time, type,
       CAST(COALESCE(last_value(turn IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS turn,
       COALESCE(last_value(CASE WHEN type = 'rtf-node-transition' THEN node_id END IGNORE NULLS)
                OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), node_id) AS node_id
FROM t
