-- Automatic-transition errors and warnings per source node.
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
, t AS (SELECT DISTINCT ON (definition_id, node_id) definition_id, node_id, node_type FROM nodes ORDER BY definition_id, node_id, pos),
p AS (SELECT definition_id, source, count(*) FILTER (WHERE COALESCE(data ->> '$.transition_mode' = 'auto', false)) AS n_auto,
             count(*) FILTER (WHERE NOT COALESCE(data ->> '$.transition_mode' = 'auto', false)) AS n_llm
      FROM edges GROUP BY 1, 2),
j AS (SELECT p.*, t.node_type FROM p LEFT JOIN t ON t.definition_id = p.definition_id AND t.node_id = p.source)
SELECT definition_id, source AS node_id, 'error' AS severity, 'end_auto_edge' AS rule FROM j WHERE node_type = 'endCall' AND n_auto > 0
UNION ALL
SELECT definition_id, source, 'error', 'multiple_auto_edges' FROM j WHERE n_auto > 1
UNION ALL
SELECT definition_id, source, 'warning', 'auto_hides_llm' FROM j WHERE n_auto = 1 AND n_llm >= 1
