-- Usage and unexpired sessions of each chat widget on 15 March 2026.
WITH t AS (
  SELECT *, NULLIF(usage_limit, 0) AS lim, TIMESTAMPTZ '2026-03-15 00:00:00+00' AS instant FROM embed_tokens)
SELECT id AS token_id, workflow_id, organization_id, usage_count, lim AS usage_limit,
       len(list_filter(sessions, lambda s: s.expires_at > instant)) AS active_sessions, len(sessions) AS sessions,
       COALESCE(usage_count >= lim, false) AS exhausted,
       is_active AND NOT COALESCE(expires_at <= instant, false) AND NOT COALESCE(usage_count >= lim, false) AS open
FROM t
