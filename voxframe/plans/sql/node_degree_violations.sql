-- Degree-limit violations by node type, and graphs with several global nodes.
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
, ids AS (SELECT DISTINCT definition_id, node_id FROM nodes),
ve AS (SELECT e.* FROM edges e
       WHERE EXISTS (SELECT 1 FROM ids WHERE ids.definition_id = e.definition_id AND ids.node_id = e.source)
         AND EXISTS (SELECT 1 FROM ids WHERE ids.definition_id = e.definition_id AND ids.node_id = e.target)),
od AS (SELECT definition_id, source AS node_id, count(DISTINCT target) AS d FROM ve GROUP BY 1, 2),
id_ AS (SELECT definition_id, target AS node_id, count(DISTINCT source) AS d FROM ve GROUP BY 1, 2),
deg AS (
  SELECT n.definition_id, n.node_id, n.node_type, COALESCE(i.d, 0) AS i, COALESCE(o.d, 0) AS o
  FROM nodes n LEFT JOIN id_ i ON i.definition_id = n.definition_id AND i.node_id = n.node_id
  LEFT JOIN od o ON o.definition_id = n.definition_id AND o.node_id = n.node_id)
SELECT definition_id, node_id, node_type, 'no_incoming_allowed' AS rule FROM deg
WHERE node_type IN ('startCall', 'trigger', 'globalNode', 'webhook', 'qa') AND i > 0
UNION ALL
SELECT definition_id, node_id, node_type, 'min_incoming_1' FROM deg WHERE node_type IN ('agentNode', 'endCall') AND i < 1
UNION ALL
SELECT definition_id, node_id, node_type, 'no_outgoing_allowed' FROM deg
WHERE node_type IN ('endCall', 'globalNode', 'webhook', 'qa') AND o > 0
UNION ALL
SELECT definition_id, NULL, 'globalNode', 'multiple_global_nodes' FROM nodes WHERE node_type = 'globalNode'
GROUP BY definition_id HAVING count(*) > 1
