-- Campaign calls per organization in the trailing second of each call.
WITH r AS (SELECT r.id AS run_id, c.organization_id, r.created_at, c.rate_limit_per_second
           FROM runs r JOIN campaigns c ON c.id = r.campaign_id)
SELECT a.run_id, a.organization_id, a.created_at, count(*) AS calls, CAST(min(b.rate_limit_per_second) AS INTEGER) AS rate_limit,
       count(*) > min(b.rate_limit_per_second) AS over_limit
FROM r a JOIN r b ON b.organization_id = a.organization_id
 AND b.created_at > a.created_at - INTERVAL 1 SECOND AND b.created_at <= a.created_at
GROUP BY a.run_id, a.organization_id, a.created_at
