-- Each run's start in its organization's zone, with the DST flag and UTC offset.
WITH r AS (
  SELECT r.id, r.created_at,
         CASE WHEN o.timezone IN (SELECT name FROM pg_timezone_names()) THEN o.timezone ELSE 'UTC' END AS zone
  FROM runs r JOIN workflows w ON w.id = r.workflow_id JOIN organizations o ON o.id = w.organization_id),
x AS (
  SELECT *, timezone(zone, created_at) AS local_time,
         epoch(timezone(zone, created_at)) - epoch(timezone('UTC', created_at)) AS off,
         least(epoch(timezone(zone, make_timestamptz(year(timezone('UTC', created_at)), 1, 1, 12, 0, 0, 'UTC')))
                 - epoch(make_timestamp(year(timezone('UTC', created_at)), 1, 1, 12, 0, 0)),
               epoch(timezone(zone, make_timestamptz(year(timezone('UTC', created_at)), 7, 1, 12, 0, 0, 'UTC')))
                 - epoch(make_timestamp(year(timezone('UTC', created_at)), 7, 1, 12, 0, 0))) AS std
  FROM r)
SELECT id AS run_id, zone, local_time, off > std AS is_dst,
       CASE WHEN off < 0 THEN '-' ELSE '+' END || CAST(CAST(floor(abs(off) / 3600) AS BIGINT) AS VARCHAR) || 'h'
       || CASE WHEN CAST(floor((abs(off) % 3600) / 60) AS BIGINT) > 0
               THEN CAST(CAST(floor((abs(off) % 3600) / 60) AS BIGINT) AS VARCHAR) || 'm' ELSE '' END AS offset
FROM x
