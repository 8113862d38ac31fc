-- Canonical form of every raw phone or SIP address in contacts, queue contexts and run contexts.
WITH cr AS (SELECT DISTINCT ON (file_key, line_no) * FROM contact_rows),
hp AS (SELECT file_key, list_position(list_transform(cells, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), 'phone_number') AS idx
       FROM cr WHERE line_no = 1),
raw AS (
  SELECT COALESCE(cr.cells[hp.idx], '') AS raw FROM cr JOIN hp ON hp.file_key = cr.file_key WHERE cr.line_no > 1 AND hp.idx > 0
  UNION SELECT context_variables ->> '$.phone_number' FROM queued_runs
  UNION SELECT initial_context ->> '$.phone_number' FROM runs
  UNION SELECT initial_context ->> '$.caller_number' FROM runs
  UNION SELECT initial_context ->> '$.called_number' FROM runs),
r AS (SELECT DISTINCT raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS s FROM raw WHERE raw IS NOT NULL),
x AS (SELECT *, regexp_replace(regexp_replace(s, '[\s\-()]', '', 'g'), '^\+', '') AS digits,
             strpos(s, ':') AS colon, strpos(s, '@') AS sign, regexp_matches(lower(s), '^sips?:') AS is_sip FROM r),
y AS (SELECT *, CASE WHEN sign > colon + 1 THEN lower(substr(s, 1, colon)) || substr(s, colon + 1, sign - colon - 1) || lower(substr(s, sign)) ELSE lower(s) END AS cased FROM x)
SELECT raw,
       CASE WHEN is_sip AND starts_with(lower(s), 'sips:') THEN regexp_replace(cased, ':5061([;?]|$)', '\1')
            WHEN is_sip THEN regexp_replace(cased, ':5060([;?]|$)', '\1')
            WHEN regexp_full_match(digits, '\d{8,15}') THEN '+' || digits ELSE lower(s) END AS normalized,
       CASE WHEN is_sip THEN 'sip_uri' WHEN regexp_full_match(digits, '\d{8,15}') THEN 'pstn' ELSE 'sip_extension' END AS kind
FROM y
