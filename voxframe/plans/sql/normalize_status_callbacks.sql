-- Carrier callbacks in the common status vocabulary (numbers canonical, as phone normalisation does).
WITH e AS (SELECT DISTINCT ON (run_id, log, seq) * FROM run_logs WHERE log = 'telephony_status_callbacks'),
m AS (SELECT * FROM (VALUES
  ('plivo', 'in-progress', 'answered'), ('plivo', 'ring', 'ringing'), ('plivo', 'hangup', 'completed'), ('plivo', 'stopstream', 'completed'),
  ('plivo', 'cancel', 'canceled'), ('plivo', 'cancelled', 'canceled'), ('plivo', 'timeout', 'no-answer'),
  ('vonage', 'started', 'initiated'), ('vonage', 'complete', 'completed'), ('vonage', 'timeout', 'no-answer'), ('vonage', 'rejected', 'busy'),
  ('cloudonix', 'answer', 'completed'), ('cloudonix', 'cancel', 'canceled'), ('cloudonix', 'congestion', 'failed'), ('cloudonix', 'noanswer', 'no-answer'),
  ('telnyx', 'call.initiated', 'initiated'), ('telnyx', 'call.answered', 'in-progress'), ('telnyx', 'call.hangup', 'completed'),
  ('telnyx', 'timeout', 'no-answer'), ('telnyx', 'call-rejected', 'failed'), ('telnyx', 'unallocated-number', 'failed'),
  ('ari', 'up', 'answered'), ('ari', 'down', 'completed'), ('ari', 'ring', 'ringing'), ('ari', 'unavailable', 'failed')) t(carrier, raw, common)),
n AS (
  SELECT run_id, seq, payload ->> '$.provider' AS provider, payload ->> '$.call_id' AS call_id, payload ->> '$.status' AS raw_status,
         payload ->> '$.from' AS f, payload ->> '$.to' AS t, payload ->> '$.direction' AS direction,
         TRY_CAST(payload ->> '$.duration' AS DOUBLE) AS duration_seconds, TRY_CAST(payload ->> '$.sip_code' AS INTEGER) AS sip_code
  FROM e)
SELECT n.run_id, n.seq, n.provider, n.call_id, n.raw_status, COALESCE(m.common, replace(lower(trim(n.raw_status)), '_', '-')) AS status,
       CASE WHEN n.f IS NULL THEN NULL
            WHEN regexp_full_match(regexp_replace(regexp_replace(trim(n.f), '[\s\-()]', '', 'g'), '^\+', ''), '\d{8,15}')
              THEN '+' || regexp_replace(regexp_replace(trim(n.f), '[\s\-()]', '', 'g'), '^\+', '')
            ELSE lower(trim(n.f)) END AS from_number,
       CASE WHEN n.t IS NULL THEN NULL
            WHEN regexp_full_match(regexp_replace(regexp_replace(trim(n.t), '[\s\-()]', '', 'g'), '^\+', ''), '\d{8,15}')
              THEN '+' || regexp_replace(regexp_replace(trim(n.t), '[\s\-()]', '', 'g'), '^\+', '')
            ELSE lower(trim(n.t)) END AS to_number,
       n.direction, n.duration_seconds, n.sip_code
FROM n LEFT JOIN m ON m.carrier = lower(n.provider) AND m.raw = replace(lower(trim(n.raw_status)), '_', '-')
