-- Default search: no filters, newest first, first page of 50, with the total.
WITH m AS (
  SELECT id, created_at,
         CASE WHEN json_type(cost_info, '$.call_duration_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(cost_info ->> '$.call_duration_seconds' AS DOUBLE)
              WHEN json_type(cost_info, '$.call_duration_seconds') = 'VARCHAR'
                   AND regexp_full_match(trim(cost_info ->> '$.call_duration_seconds'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(trim(cost_info ->> '$.call_duration_seconds') AS DOUBLE) END AS duration_seconds
  FROM runs)
SELECT id, created_at, duration_seconds,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS position,
       (SELECT count(*) FROM m) AS total
FROM m
QUALIFY position <= 50
