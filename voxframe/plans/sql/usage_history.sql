-- Usage page 1 (50 rows) of organization 1 with totals.
WITH r AS (
  SELECT r.id, r.created_at,
         CASE WHEN COALESCE(CASE WHEN json_type(r.cost_info, '$.credits') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(r.cost_info ->> '$.credits' AS DOUBLE) END, 0) = 0
              THEN round_even(CAST(r.cost_info ->> '$.total_cost_usd' AS DOUBLE) * 100, 2)
              ELSE CAST(r.cost_info ->> '$.credits' AS DOUBLE) END AS credits,
         CAST(round_even(CASE WHEN json_type(r.cost_info, '$.call_duration_seconds') IN ('UBIGINT','BIGINT','DOUBLE')
                THEN CAST(r.cost_info ->> '$.call_duration_seconds' AS DOUBLE)
              WHEN json_type(r.cost_info, '$.call_duration_seconds') = 'VARCHAR'
                   AND regexp_full_match(trim(r.cost_info ->> '$.call_duration_seconds'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(trim(r.cost_info ->> '$.call_duration_seconds') AS DOUBLE) END, 0) AS BIGINT) AS seconds,
         CASE WHEN r.call_type = 'inbound' THEN r.initial_context ->> '$.caller_number'
              ELSE r.initial_context ->> '$.phone_number' END AS customer_number
  FROM runs r WHERE r.workflow_id IN (SELECT id FROM workflows WHERE organization_id = 1)),
p AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM r QUALIFY position <= 50)
SELECT id AS run_id, created_at, credits, seconds, customer_number, position,
       (SELECT count(*) FROM r) AS total_rows,
       (SELECT sum(credits) FROM p) AS page_credits,
       (SELECT sum(seconds) FROM p) AS page_seconds
FROM p
