-- Runs and XFER transfers per organization and local day.
WITH r AS (
  SELECT w.organization_id,
         CAST(timezone(CASE WHEN o.timezone IN (SELECT name FROM pg_timezone_names()) THEN o.timezone ELSE 'UTC' END,
                       r.created_at) AS DATE) AS day,
         r.gathered_context ->> '$.mapped_call_disposition' AS mapped
  FROM runs r JOIN workflows w ON w.id = r.workflow_id LEFT JOIN organizations o ON o.id = w.organization_id)
SELECT organization_id, day, count(*) AS total_runs, count(*) FILTER (WHERE mapped = 'XFER') AS xfer_runs
FROM r GROUP BY 1, 2
