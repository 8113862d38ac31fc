-- Contact fields typed per the default parameter spec.
WITH q AS (SELECT id, CAST(CAST(context_variables AS JSON) AS MAP(VARCHAR, VARCHAR)) AS vals FROM queued_runs),
spec AS (SELECT * FROM (VALUES ('phone_number', 'string', true), ('first_name', 'string', true),
                               ('retry_attempt', 'number', false), ('is_retry', 'boolean', false)) t(name, type, required)),
x AS (SELECT q.id, spec.*, q.vals[spec.name] AS raw,
             regexp_replace(q.vals[spec.name], '^\s+|\s+$', '', 'g') AS txt FROM q, spec)
SELECT id AS queued_run_id, name, type,
       CASE WHEN type = 'string' THEN raw END AS string_value,
       CASE WHEN type = 'number' AND txt <> '' THEN TRY_CAST(txt AS DOUBLE) END AS number_value,
       CASE WHEN type = 'number' AND regexp_full_match(txt, '[-+]?\d+') THEN TRY_CAST(txt AS BIGINT) END AS integer_value,
       CASE WHEN type = 'boolean' THEN CASE WHEN lower(txt) IN ('true', '1', 'yes', 'y', 'on') THEN true
                                            WHEN lower(txt) IN ('false', '0', 'no', 'n', 'off') THEN false END END AS boolean_value,
       CASE WHEN required AND (raw IS NULL OR txt = '') THEN 'required value is empty'
            WHEN NOT (raw IS NULL OR txt = '') AND type = 'number' AND TRY_CAST(txt AS DOUBLE) IS NULL THEN 'not a number: ' || raw
            WHEN NOT (raw IS NULL OR txt = '') AND type = 'boolean'
                 AND lower(txt) NOT IN ('true', '1', 'yes', 'y', 'on', 'false', '0', 'no', 'n', 'off') THEN 'not a boolean: ' || raw END AS error
FROM x
