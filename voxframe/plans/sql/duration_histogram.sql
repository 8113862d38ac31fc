-- Six duration buckets per organization and local day, all present.
WITH r AS (
  SELECT w.organization_id,
         CAST(timezone(CASE WHEN o.timezone IN (SELECT name FROM pg_timezone_names()) THEN o.timezone ELSE 'UTC' END,
                       r.created_at) AS DATE) AS day,
         CASE WHEN json_type(r.cost_info, '$.call_duration_seconds') IS NULL THEN 0.0
              WHEN json_type(r.cost_info, '$.call_duration_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(r.cost_info ->> '$.call_duration_seconds' AS DOUBLE)
              WHEN json_type(r.cost_info, '$.call_duration_seconds') = 'VARCHAR'
                   AND regexp_full_match(trim(r.cost_info ->> '$.call_duration_seconds'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(trim(r.cost_info ->> '$.call_duration_seconds') AS DOUBLE) END AS d
  FROM runs r JOIN workflows w ON w.id = r.workflow_id LEFT JOIN organizations o ON o.id = w.organization_id),
days AS (SELECT organization_id, day, count(d) AS counted FROM r GROUP BY 1, 2),
b AS (SELECT * FROM (VALUES ('0-10', 0, 10), ('10-30', 10, 30), ('30-60', 30, 60), ('60-120', 60, 120),
                            ('120-180', 120, 180), ('>180', 180, 1e300)) t(bucket, lo, hi))
SELECT days.organization_id, days.day, b.bucket,
       (SELECT count(*) FROM r WHERE r.organization_id IS NOT DISTINCT FROM days.organization_id AND r.day = days.day
          AND r.d >= b.lo AND r.d < b.hi) AS runs,
       CASE WHEN days.counted = 0 THEN 0.0 ELSE round_even(
         (SELECT count(*) FROM r WHERE r.organization_id IS NOT DISTINCT FROM days.organization_id AND r.day = days.day
            AND r.d >= b.lo AND r.d < b.hi) / days.counted * 100, 2) END AS percent
FROM days, b
