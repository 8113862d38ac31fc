-- Whether each campaign may dial at 2026-02-16 10:00 UTC.
WITH w AS (
  SELECT id, json_extract(orchestrator_metadata, '$.schedule_config') AS sc FROM campaigns),
x AS (
  SELECT id, sc, COALESCE(sc ->> '$.timezone', 'UTC') AS tz,
         CAST(json_extract(sc, '$.slots') AS STRUCT(day_of_week INTEGER, start_time VARCHAR, end_time VARCHAR)[]) AS slots,
         timezone(CASE WHEN COALESCE(sc ->> '$.timezone', 'UTC') IN (SELECT name FROM pg_timezone_names()) THEN COALESCE(sc ->> '$.timezone', 'UTC') ELSE 'UTC' END, TIMESTAMPTZ '2026-02-16 10:00:00+00') AS lt
  FROM w)
SELECT id AS campaign_id,
       sc IS NULL OR json_type(sc) = 'NULL' OR NOT COALESCE(TRY_CAST(sc ->> '$.enabled' AS BOOLEAN), false)
       OR slots IS NULL OR len(slots) = 0 OR tz NOT IN (SELECT name FROM pg_timezone_names())
       OR len(list_filter(slots, lambda s: s.day_of_week = (isodow(lt) - 1)
                                 AND s.start_time <= strftime(lt, '%H:%M')
                                 AND strftime(lt, '%H:%M') < s.end_time)) > 0 AS allowed
FROM x
