-- UTC billing period of each run.
WITH
pr AS (
  SELECT r.id AS run_id, w.organization_id, o.quota_type, COALESCE(o.quota_reset_day, 1) AS d,
         timezone('UTC', r.created_at) AS tu, timezone('UTC', o.quota_start_date) AS sd
  FROM runs r JOIN workflows w ON w.id = r.workflow_id JOIN organizations o ON o.id = w.organization_id),
pr2 AS (
  SELECT *, make_timestamp(year(tu), month(tu), d, 0, 0, 0) AS this_month,
         year(tu) - year(sd) - CASE WHEN month(tu) < month(sd) OR (month(tu) = month(sd) AND day(tu) < day(sd)) THEN 1 ELSE 0 END AS yrs
  FROM pr),
pr3 AS (
  SELECT run_id, organization_id,
         CASE WHEN quota_type = 'monthly' THEN
                CASE WHEN day(tu) >= d THEN this_month ELSE this_month - INTERVAL 1 MONTH END
              WHEN sd IS NULL THEN make_timestamp(year(tu), 1, 1, 0, 0, 0)
              ELSE sd + to_years(CAST(yrs AS INTEGER)) END AS period_start,
         CASE WHEN quota_type = 'monthly' THEN INTERVAL 1 MONTH ELSE INTERVAL 1 YEAR END AS step,
         quota_type, sd, yrs
  FROM pr2),
periods AS (
  SELECT run_id, organization_id, period_start,
         CASE WHEN quota_type = 'monthly' OR sd IS NULL THEN period_start + step
              ELSE sd + to_years(CAST(yrs + 1 AS INTEGER)) END - INTERVAL 1 SECOND AS period_end
  FROM pr3)
SELECT run_id, organization_id, period_start, period_end FROM periods
