-- Five most frequent disposition codes per organization and local day, plus Other.
WITH r AS (
  SELECT w.organization_id,
         CAST(timezone(CASE WHEN o.timezone IN (SELECT name FROM pg_timezone_names()) THEN o.timezone ELSE 'UTC' END,
                       r.created_at) AS DATE) AS day,
         translate(CASE WHEN json_type(r.gathered_context, '$.mapped_call_disposition') IS NULL THEN 'UNKNOWN'
                        WHEN json_type(r.gathered_context, '$.mapped_call_disposition') = 'NULL' THEN 'null'
                        ELSE r.gathered_context ->> '$.mapped_call_disposition' END, '''"', '') AS code
  FROM runs r JOIN workflows w ON w.id = r.workflow_id LEFT JOIN organizations o ON o.id = w.organization_id),
c AS (
  SELECT organization_id, day, code, count(*) AS runs,
         row_number() OVER (PARTITION BY organization_id, day ORDER BY count(*) DESC, code) AS rnk,
         sum(count(*)) OVER (PARTITION BY organization_id, day) AS total
  FROM r GROUP BY 1, 2, 3)
SELECT organization_id, day, CASE WHEN rnk <= 5 THEN code ELSE 'Other' END AS code,
       CAST(least(rnk, 6) AS INTEGER) AS rank, sum(runs) AS runs,
       round_even(sum(runs) / any_value(total) * 100, 2) AS percent
FROM c GROUP BY 1, 2, 3, 4
