-- Contact lines whose cell of a needed template variable is missing or blank.
WITH
cr AS (SELECT DISTINCT ON (file_key, line_no) * FROM contact_rows),
hd AS (SELECT file_key, list_transform(cells, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS headers
       FROM cr WHERE line_no = 1),
hp AS (SELECT file_key, headers, list_position(headers, 'phone_number') AS idx FROM hd),
dl AS (SELECT cr.file_key, cr.line_no, cr.cells, hp.headers, hp.idx,
              CASE WHEN hp.idx > 0 THEN regexp_replace(COALESCE(cr.cells[hp.idx], ''), '^\s+|\s+$', '', 'g') END AS phone
       FROM cr LEFT JOIN hp ON hp.file_key = cr.file_key WHERE cr.line_no > 1),
fl AS (SELECT file_key, line_no,
              phone <> '' AND NOT starts_with(phone, '+') AS missing_plus,
              phone <> '' AND row_number() OVER (PARTITION BY file_key, phone ORDER BY line_no) > 1 AS dup
       FROM dl),
files AS (SELECT DISTINCT file_key FROM cr),
st AS (
  SELECT f.file_key,
         CASE WHEN (SELECT count(*) FROM dl WHERE dl.file_key = f.file_key) = 0 THEN 'no_data_rows'
              WHEN COALESCE((SELECT idx FROM hp WHERE hp.file_key = f.file_key), 0) = 0 THEN 'missing_phone_column'
              WHEN (SELECT count(*) FROM fl WHERE fl.file_key = f.file_key AND fl.missing_plus) > 0 THEN 'missing_plus'
              WHEN (SELECT count(*) FROM fl WHERE fl.file_key = f.file_key AND fl.dup) > 0 THEN 'duplicate_phone' END AS rule
  FROM files f)
,
dj AS (SELECT id AS definition_id, workflow_id, CASE WHEN json_valid(workflow_json) THEN CAST(workflow_json AS JSON) END AS j FROM definitions),
na AS (SELECT definition_id, workflow_id, CAST(json_extract(j, '$.nodes') AS JSON[]) AS arr FROM dj WHERE j IS NOT NULL),
nodes AS (
  SELECT definition_id, workflow_id, pos, n ->> '$.id' AS node_id, n ->> '$.type' AS node_type, json_extract(n, '$.data') AS data
  FROM (SELECT definition_id, workflow_id, unnest(range(len(arr))) AS pos, unnest(arr) AS n FROM na)),
ea AS (SELECT definition_id, CAST(json_extract(j, '$.edges') AS JSON[]) AS arr FROM dj WHERE j IS NOT NULL),
edges AS (
  SELECT definition_id, e ->> '$.id' AS edge_id, e ->> '$.source' AS source, e ->> '$.target' AS target, json_extract(e, '$.data') AS data
  FROM (SELECT definition_id, unnest(arr) AS e FROM ea))
, cur AS (SELECT workflow_id, max(id) AS current_id FROM definitions WHERE is_current GROUP BY 1),
wd AS (SELECT w.id AS workflow_id, COALESCE(w.released_definition_id, cur.current_id) AS definition_id
       FROM workflows w LEFT JOIN cur ON cur.workflow_id = w.id),
texts AS (
  SELECT definition_id, data ->> '$.prompt' AS t FROM nodes UNION ALL
  SELECT definition_id, data ->> '$.greeting' FROM nodes UNION ALL
  SELECT definition_id, data ->> '$.transition_speech' FROM edges),
m AS (SELECT definition_id, unnest(regexp_extract_all(t, '\{\{\s*([^\s|}]+)\s*([|}])', 1)) AS name,
             unnest(regexp_extract_all(t, '\{\{\s*([^\s|}]+)\s*([|}])', 2)) AS term
      FROM texts WHERE t IS NOT NULL),
rv AS (SELECT DISTINCT definition_id, name AS variable FROM m
       WHERE term = '}' AND NOT contains(name, '.') AND name NOT IN ('campaign_id', 'provider', 'source_uuid')),
need AS (
  SELECT c.id AS campaign_id, c.source_id AS file_key, rv.variable,
         COALESCE(list_position(hp.headers, rv.variable), 0) AS idx
  FROM campaigns c JOIN wd ON wd.workflow_id = c.workflow_id JOIN rv ON rv.definition_id = wd.definition_id
  LEFT JOIN hp ON hp.file_key = c.source_id
  WHERE rv.variable <> 'phone_number')
SELECT campaign_id, variable, 'missing_column' AS issue, CAST(NULL AS BIGINT) AS line_no FROM need WHERE idx = 0
UNION ALL
SELECT n.campaign_id, n.variable, 'blank_value', dl.line_no
FROM need n JOIN dl ON dl.file_key = n.file_key
WHERE n.idx > 0 AND regexp_replace(COALESCE(dl.cells[n.idx], ''), '^\s+|\s+$', '', 'g') = ''
