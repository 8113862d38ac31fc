-- Inbound caller numbers matched to contact phone lines.
WITH cr AS (SELECT DISTINCT ON (file_key, line_no) * FROM contact_rows),
hp AS (SELECT file_key, list_position(list_transform(cells, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), 'phone_number') AS idx
       FROM cr WHERE line_no = 1),
rt AS (SELECT cr.file_key, cr.line_no,
              regexp_replace(regexp_replace(regexp_replace(COALESCE(cr.cells[hp.idx], ''), '^\s+|\s+$', '', 'g'), '[ -]', '', 'g'), '^\+', '') AS b
       FROM cr JOIN hp ON hp.file_key = cr.file_key WHERE cr.line_no > 1 AND hp.idx > 0),
lt AS (SELECT id AS run_id, regexp_replace(regexp_replace(initial_context ->> '$.caller_number', '[ -]', '', 'g'), '^\+', '') AS a
       FROM runs WHERE call_type = 'inbound'),
l AS (SELECT * FROM lt WHERE a IS NOT NULL AND a <> ''),
r AS (SELECT * FROM rt WHERE b <> ''),
codes AS (SELECT * FROM (VALUES ('91'), ('1'), ('44')) t(code))
SELECT DISTINCT l.run_id, r.file_key, r.line_no
FROM l JOIN r ON l.a = r.b
   OR EXISTS (SELECT 1 FROM codes WHERE l.a = code || r.b OR (starts_with(r.b, '0') AND l.a = code || substr(r.b, 2))
                                     OR r.b = code || l.a OR (starts_with(l.a, '0') AND r.b = code || substr(l.a, 2)))
