-- Template variables each stored graph needs from contact data.
WITH
dj AS (SELECT id AS definition_id, workflow_id, CASE WHEN json_valid(workflow_json) THEN CAST(workflow_json AS JSON) END AS j FROM definitions),
na AS (SELECT definition_id, workflow_id, CAST(json_extract(j, '$.nodes') AS JSON[]) AS arr FROM dj WHERE j IS NOT NULL),
nodes AS (
  SELECT definition_id, workflow_id, pos, n ->> '$.id' AS node_id, n ->> '$.type' AS node_type, json_extract(n, '$.data') AS data
  FROM (SELECT definition_id, workflow_id, unnest(range(len(arr))) AS pos, unnest(arr) AS n FROM na)),
ea AS (SELECT definition_id, CAST(json_extract(j, '$.edges') AS JSON[]) AS arr FROM dj WHERE j IS NOT NULL),
edges AS (
  SELECT definition_id, e ->> '$.id' AS edge_id, e ->> '$.source' AS source, e ->> '$.target' AS target, json_extract(e, '$.data') AS data
  FROM (SELECT definition_id, unnest(arr) AS e FROM ea))
, texts AS (
  SELECT definition_id, data ->> '$.prompt' AS t FROM nodes UNION ALL
  SELECT definition_id, data ->> '$.greeting' FROM nodes UNION ALL
  SELECT definition_id, data ->> '$.transition_speech' FROM edges),
m AS (SELECT definition_id, unnest(regexp_extract_all(t, '\{\{\s*([^\s|}]+)\s*(\||\}\})', 1)) AS name,
             unnest(regexp_extract_all(t, '\{\{\s*([^\s|}]+)\s*(\||\}\})', 2)) AS term
      FROM texts WHERE t IS NOT NULL)
SELECT DISTINCT definition_id, name AS variable FROM m
WHERE term = '}}' AND NOT contains(name, '.') AND name NOT IN ('campaign_id', 'provider', 'source_uuid')
