-- QA selection with defaults: min 15 s, no voicemail, sample rate 100, seed 0.
WITH r AS (
  SELECT id,
         CASE WHEN json_type(usage_info, '$.call_duration_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(usage_info ->> '$.call_duration_seconds' AS DOUBLE) END AS d,
         list_contains(CAST(json_extract(gathered_context, '$.call_tags') AS VARCHAR[]), 'voicemail_detected') AS vm,
         ('0x' || substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100 AS bucket
  FROM runs WHERE state = 'completed'),
s AS (
  SELECT id, CASE WHEN d < 15 THEN 'too_short' WHEN COALESCE(vm, false) THEN 'voicemail'
                  WHEN bucket >= 100 THEN 'sampled_out' END AS skip_reason FROM r)
SELECT id AS run_id, skip_reason IS NULL AS selected, skip_reason FROM s
