-- Calls per organization by local weekday and hour, connected share and mean duration.
WITH cb AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'telephony_status_callbacks'),
st AS (SELECT run_id, arg_min(payload ->> '$.status', seq) FILTER (WHERE payload ->> '$.status' IN
         ('completed', 'failed', 'busy', 'no-answer', 'canceled', 'error')) AS terminal_status FROM cb GROUP BY run_id),
r AS (
  SELECT r.id, w.organization_id,
         timezone(CASE WHEN o.timezone IN (SELECT name FROM pg_timezone_names()) THEN o.timezone ELSE 'UTC' END, r.created_at) AS lt,
         CASE WHEN json_type(r.cost_info, '$.call_duration_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(r.cost_info ->> '$.call_duration_seconds' AS DOUBLE)
              WHEN json_type(r.cost_info, '$.call_duration_seconds') = 'VARCHAR'
                   AND regexp_full_match(trim(r.cost_info ->> '$.call_duration_seconds'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(trim(r.cost_info ->> '$.call_duration_seconds') AS DOUBLE) END AS d
  FROM runs r JOIN workflows w ON w.id = r.workflow_id LEFT JOIN organizations o ON o.id = w.organization_id)
SELECT organization_id, CAST(isodow(lt) - 1 AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS hour, count(*) AS calls,
       count(*) FILTER (WHERE st.terminal_status = 'completed') AS connected,
       CASE WHEN count(st.terminal_status) > 0
            THEN round_even(count(*) FILTER (WHERE st.terminal_status = 'completed') / count(st.terminal_status), 4) END AS connected_share,
       round_even(avg(d), 2) AS mean_duration_s
FROM r LEFT JOIN st ON st.run_id = r.id GROUP BY 1, 2, 3
