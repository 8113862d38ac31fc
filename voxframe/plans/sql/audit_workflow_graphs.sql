-- Structural violations of every stored graph.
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
, types AS (SELECT definition_id, node_id, any_value(node_type) AS node_type FROM nodes GROUP BY 1, 2),
sc AS (SELECT dj.definition_id, count(n.node_id) FILTER (WHERE n.node_type = 'startCall') AS n
       FROM dj LEFT JOIN nodes n ON n.definition_id = dj.definition_id WHERE dj.j IS NOT NULL GROUP BY 1),
er AS (
  SELECT e.definition_id, COALESCE(e.edge_id, e.source || '->' || e.target) AS edge_id, e.source AS source_id, e.target AS target_id,
         unnest(list_filter([
           CASE WHEN s.node_type IS NULL THEN 'source_id_missing' END,
           CASE WHEN t.node_type IS NULL THEN 'target_id_missing' END,
           CASE WHEN s.node_type IN ('endCall', 'globalNode', 'webhook', 'qa') THEN 'source_max_outgoing_0:' || s.node_type END,
           CASE WHEN t.node_type IN ('startCall', 'trigger', 'globalNode', 'webhook', 'qa') THEN 'target_max_incoming_0:' || t.node_type END
         ], lambda x: x IS NOT NULL)) AS reason
  FROM edges e LEFT JOIN types s ON s.definition_id = e.definition_id AND s.node_id = e.source
  LEFT JOIN types t ON t.definition_id = e.definition_id AND t.node_id = e.target)
SELECT definition_id, NULL AS edge_id, NULL AS source_id, NULL AS target_id, 'invalid_json' AS reason FROM dj WHERE j IS NULL
UNION ALL
SELECT definition_id, '(graph)', NULL, NULL, CASE WHEN n = 0 THEN 'no_start_node' ELSE 'multiple_start_nodes:' || CAST(n AS VARCHAR) END
FROM sc WHERE n <> 1
UNION ALL
SELECT DISTINCT definition_id, edge_id, source_id, target_id, reason FROM er
