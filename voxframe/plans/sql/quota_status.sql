-- Quota use per organization in the period holding 2026-03-15 00:00 UTC, estimate 0.
WITH
base AS (
  SELECT r.id, w.organization_id, r.usage_info, r.created_at, r.workflow_id
  FROM runs r LEFT JOIN workflows w ON w.id = r.workflow_id
  WHERE r.state = 'completed' AND json_valid(r.usage_info) AND json_type(r.usage_info) = 'OBJECT'
    AND len(json_keys(r.usage_info)) > 0),
e AS (
  SELECT id, 'llm' AS service, unnest(map_entries(CAST(json_extract(usage_info, '$.llm') AS MAP(VARCHAR, JSON)))) AS kv FROM base
  UNION ALL
  SELECT id, 'tts', unnest(map_entries(CAST(json_extract(usage_info, '$.tts') AS MAP(VARCHAR, JSON)))) FROM base
  UNION ALL
  SELECT id, 'stt', unnest(map_entries(CAST(json_extract(usage_info, '$.stt') AS MAP(VARCHAR, JSON)))) FROM base),
s AS (
  SELECT id, service, kv.value AS v,
         CASE WHEN strpos(kv.key, '|||') > 0 THEN substr(kv.key, 1, strpos(kv.key, '|||') - 1) ELSE kv.key END AS processor,
         CASE WHEN strpos(kv.key, '|||') > 0 THEN substr(kv.key, strpos(kv.key, '|||') + 3) ELSE 'unknown' END AS model
  FROM e),
fp AS (SELECT service, arg_min(provider, (provider_rank, provider)) AS fallback FROM prices GROUP BY 1),
pm AS (
  SELECT s.*,
         CASE WHEN s.service = 'tts' AND lower(s.model) IN ('none', 'null', '') THEN split_part(s.processor, '_', 1)
              WHEN contains(lower(s.model), 'gpt') OR contains(lower(s.model), 'whisper') OR contains(lower(s.model), 'openai') THEN 'openai'
              WHEN contains(lower(s.model), 'groq') THEN 'groq'
              WHEN contains(lower(s.model), 'eleven') THEN 'elevenlabs'
              WHEN contains(lower(s.model), 'deepgram') OR contains(lower(s.model), 'nova')
                   OR contains(lower(s.model), 'phonecall') OR contains(lower(s.model), 'general') THEN 'deepgram'
              ELSE fp.fallback END AS provider,
         CASE WHEN s.service = 'tts' AND lower(s.model) IN ('none', 'null', '') THEN 'default' ELSE s.model END AS pmodel
  FROM s LEFT JOIN fp USING (service)),
book AS (
  SELECT service, provider, model, CAST(input_price AS DOUBLE) / per_units AS in_rate,
         CAST(COALESCE(output_price, 0) AS DOUBLE) / per_units AS out_rate FROM prices),
rated AS (
  SELECT pm.id, pm.service, pm.v,
         COALESCE(a.in_rate, b.in_rate, c.in_rate, d.in_rate, 0) AS in_rate,
         COALESCE(a.out_rate, b.out_rate, c.out_rate, d.out_rate, 0) AS out_rate
  FROM pm
  LEFT JOIN book a ON a.service = pm.service AND a.provider = pm.provider AND a.model = pm.pmodel
  LEFT JOIN book b ON b.service = pm.service AND b.provider = pm.provider AND b.model = 'default'
  LEFT JOIN book c ON c.service = pm.service AND c.provider = 'default' AND c.model = pm.pmodel
  LEFT JOIN book d ON d.service = pm.service AND d.provider = 'default' AND d.model = 'default'),
costed AS (
  SELECT id, service,
         CASE WHEN service = 'llm' THEN greatest(0.0,
                COALESCE(CAST(v ->> '$.prompt_tokens' AS BIGINT), 0) * in_rate
              + COALESCE(CAST(v ->> '$.completion_tokens' AS BIGINT), 0) * out_rate
              - COALESCE(CAST(v ->> '$.cache_read_input_tokens' AS BIGINT), 0) * in_rate * 0.5
              + COALESCE(CAST(v ->> '$.cache_creation_input_tokens' AS BIGINT), 0) * in_rate * 0.25)
              ELSE COALESCE(TRY_CAST(v ->> '$' AS DOUBLE), 0) * in_rate END AS cost
  FROM rated),
per_run AS (
  SELECT id, sum(cost) FILTER (WHERE service = 'llm') AS llm, sum(cost) FILTER (WHERE service = 'tts') AS tts,
         sum(cost) FILTER (WHERE service = 'stt') AS stt FROM costed GROUP BY id),
costs AS (
  SELECT base.id AS run_id, base.organization_id,
         COALESCE(llm, 0) AS llm_usd, COALESCE(tts, 0) AS tts_usd, COALESCE(stt, 0) AS stt_usd,
         COALESCE(llm, 0) + COALESCE(tts, 0) + COALESCE(stt, 0) AS total_usd,
         (COALESCE(llm, 0) + COALESCE(tts, 0) + COALESCE(stt, 0)) * 100 AS credits,
         CASE WHEN o.price_per_second_usd IS NOT NULL AND o.price_per_second_usd <> 0
                   AND json_type(base.usage_info, '$.call_duration_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(base.usage_info ->> '$.call_duration_seconds' AS DOUBLE) * o.price_per_second_usd END AS charge_usd
  FROM base LEFT JOIN per_run ON per_run.id = base.id LEFT JOIN organizations o ON o.id = base.organization_id)
,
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
,
cycles AS (
  SELECT p.organization_id, p.period_start, max(p.period_end) AS period_end, count(*) AS runs,
         sum(c.credits) AS credits,
         COALESCE(sum(CAST(COALESCE(round_even(CASE WHEN json_type(r.usage_info, '$.call_duration_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                  THEN CAST(r.usage_info ->> '$.call_duration_seconds' AS DOUBLE) END, 0), 0) AS BIGINT)), 0) AS seconds,
         sum(c.total_usd) AS usd, COALESCE(sum(c.charge_usd), 0) AS charge_usd
  FROM costs c JOIN periods p ON p.run_id = c.run_id JOIN runs r ON r.id = c.run_id
  GROUP BY 1, 2)
,
q0 AS (
  SELECT o.*, timestamp '2026-03-15 00:00:00' AS tu, timezone('UTC', o.quota_start_date) AS sd, COALESCE(o.quota_reset_day, 1) AS d
  FROM organizations o),
q1 AS (
  SELECT *, make_timestamp(year(tu), month(tu), d, 0, 0, 0) AS this_month,
         year(tu) - year(sd) - CASE WHEN month(tu) < month(sd) OR (month(tu) = month(sd) AND day(tu) < day(sd)) THEN 1 ELSE 0 END AS yrs
  FROM q0),
q2 AS (
  SELECT *,
         CASE WHEN quota_type = 'monthly' THEN CASE WHEN day(tu) >= d THEN this_month ELSE this_month - INTERVAL 1 MONTH END
              WHEN sd IS NULL THEN make_timestamp(year(tu), 1, 1, 0, 0, 0)
              ELSE sd + to_years(CAST(yrs AS INTEGER)) END AS period_start
  FROM q1),
q3 AS (
  SELECT *, CASE WHEN quota_type = 'monthly' THEN period_start + INTERVAL 1 MONTH
                 WHEN sd IS NULL THEN period_start + INTERVAL 1 YEAR
                 ELSE sd + to_years(CAST(yrs + 1 AS INTEGER)) END - INTERVAL 1 SECOND AS period_end
  FROM q2),
q4 AS (
  SELECT q3.id AS organization_id, q3.period_end, q3.quota_enabled,
         (q3.price_per_second_usd IS NOT NULL AND q3.price_per_second_usd <> 0 AND q3.quota_usd IS NOT NULL) AS by_usd,
         q3.quota_usd, q3.quota_credits, COALESCE(c.credits, 0) AS credits, COALESCE(c.charge_usd, 0) AS charge
  FROM q3 LEFT JOIN cycles c ON c.organization_id = q3.id AND c.period_start = q3.period_start),
q5 AS (
  SELECT organization_id, CASE WHEN by_usd THEN 'usd' ELSE 'credits' END AS basis,
         CASE WHEN by_usd THEN charge ELSE credits END AS used,
         CASE WHEN by_usd THEN quota_usd ELSE CAST(COALESCE(quota_credits, 0) AS DOUBLE) END AS quota,
         period_end, quota_enabled FROM q4)
SELECT organization_id, basis, used, quota, CASE WHEN quota = 0 THEN 0.0 ELSE used / quota * 100 END AS percent_used, CAST(period_end + INTERVAL 1 SECOND AS DATE) AS next_refresh, (NOT quota_enabled) OR used + 0 <= quota AS allowed FROM q5
