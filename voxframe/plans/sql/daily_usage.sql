-- Completed runs per organization and local day, with a per-organization total row.
WITH r AS (
  SELECT w.organization_id,
         CAST(timezone(CASE WHEN o.timezone IN (SELECT name FROM pg_timezone_names()) THEN o.timezone ELSE 'UTC' END,
                       r.created_at) AS DATE) AS day,
         COALESCE(CASE WHEN json_type(r.cost_info, '$.call_duration_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                         THEN CAST(r.cost_info ->> '$.call_duration_seconds' AS DOUBLE)
                       WHEN json_type(r.cost_info, '$.call_duration_seconds') = 'VARCHAR'
                            AND regexp_full_match(trim(r.cost_info ->> '$.call_duration_seconds'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                         THEN CAST(trim(r.cost_info ->> '$.call_duration_seconds') AS DOUBLE) END, 0.0) AS secs,
         CASE WHEN json_type(r.cost_info, '$.total_cost_usd') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(r.cost_info ->> '$.total_cost_usd' AS DOUBLE) END AS usd,
         CASE WHEN json_type(r.cost_info, '$.credits') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND CAST(r.cost_info ->> '$.credits' AS DOUBLE) <> 0 THEN CAST(r.cost_info ->> '$.credits' AS DOUBLE)
              ELSE CAST(r.cost_info ->> '$.total_cost_usd' AS DOUBLE) * 100 END AS credits
  FROM runs r JOIN workflows w ON w.id = r.workflow_id LEFT JOIN organizations o ON o.id = w.organization_id
  WHERE r.is_completed)
SELECT organization_id, day, count(*) AS calls, round_even(sum(secs) / 60, 1) AS minutes,
       round_even(COALESCE(sum(usd), 0), 2) AS usd, round_even(COALESCE(sum(credits), 0), 0) AS credits
FROM r GROUP BY GROUPING SETS ((organization_id, day), (organization_id))
