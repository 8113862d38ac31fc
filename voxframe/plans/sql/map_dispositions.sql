-- Raw disposition (else end reason) through the organization's mapping.
WITH r AS (
  SELECT r.id, w.organization_id,
         CASE WHEN json_type(r.gathered_context, '$.call_disposition') = 'VARCHAR'
                   AND r.gathered_context ->> '$.call_disposition' <> '' THEN r.gathered_context ->> '$.call_disposition'
              WHEN json_type(r.gathered_context, '$.end_reason') = 'VARCHAR'
                   AND r.gathered_context ->> '$.end_reason' <> '' THEN r.gathered_context ->> '$.end_reason' END AS raw
  FROM runs r LEFT JOIN workflows w ON w.id = r.workflow_id),
m AS (SELECT id, CAST(CAST(disposition_mapping AS JSON) AS MAP(VARCHAR, VARCHAR)) AS mapping FROM organizations)
SELECT r.id AS run_id, r.organization_id, r.raw,
       CASE WHEN r.raw IS NOT NULL AND m.mapping IS NOT NULL AND map_contains(m.mapping, r.raw)
            THEN m.mapping[r.raw] ELSE r.raw END AS mapped
FROM r LEFT JOIN m ON m.id = r.organization_id
