-- Report rows for local day 2026-02-01.
WITH r AS (
  SELECT r.*, w.organization_id, w.name AS workflow_name,
         CASE WHEN o.timezone IN (SELECT name FROM pg_timezone_names()) THEN o.timezone ELSE 'UTC' END AS zone
  FROM runs r JOIN workflows w ON w.id = r.workflow_id LEFT JOIN organizations o ON o.id = w.organization_id)
SELECT organization_id, id AS run_id, workflow_id, workflow_name, campaign_id,
       translate(COALESCE(gathered_context ->> '$.customer_phone_number', initial_context ->> '$.phone_number', ''), '''"', '') AS phone,
       translate(CASE WHEN json_type(gathered_context, '$.mapped_call_disposition') IS NULL THEN 'UNKNOWN'
                      WHEN json_type(gathered_context, '$.mapped_call_disposition') = 'NULL' THEN 'null'
                      ELSE gathered_context ->> '$.mapped_call_disposition' END, '''"', '') AS disposition,
       COALESCE(CASE WHEN json_type(cost_info, '$.call_duration_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                       THEN CAST(cost_info ->> '$.call_duration_seconds' AS DOUBLE)
                     WHEN json_type(cost_info, '$.call_duration_seconds') = 'VARCHAR'
                          AND regexp_full_match(trim(cost_info ->> '$.call_duration_seconds'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                       THEN CAST(trim(cost_info ->> '$.call_duration_seconds') AS DOUBLE) END, 0.0) AS duration_seconds
FROM r WHERE CAST(timezone(zone, created_at) AS DATE) = DATE '2026-02-01'
