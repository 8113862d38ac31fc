-- Trigger actions per workflow: chosen graph against the workflow's other published and archived versions.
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
, trig AS (SELECT definition_id, workflow_id, data ->> '$.trigger_path' AS trigger_path FROM nodes
           WHERE node_type = 'trigger' AND data ->> '$.trigger_path' IS NOT NULL),
cur AS (SELECT workflow_id, max(id) AS current_id FROM definitions WHERE is_current GROUP BY 1),
chosen AS (SELECT w.id AS workflow_id, COALESCE(w.released_definition_id, cur.current_id) AS chosen
           FROM workflows w LEFT JOIN cur ON cur.workflow_id = w.id),
wanted AS (SELECT DISTINCT t.workflow_id, t.trigger_path FROM trig t JOIN chosen c ON c.chosen = t.definition_id AND c.workflow_id = t.workflow_id),
scope AS (SELECT DISTINCT workflow_id FROM chosen WHERE chosen IS NOT NULL),
ex_all AS (SELECT DISTINCT t.workflow_id, t.trigger_path, CASE WHEN d.status = 'published' THEN 'active' ELSE 'archived' END AS state
           FROM trig t JOIN definitions d ON d.id = t.definition_id
           WHERE t.definition_id NOT IN (SELECT chosen FROM chosen WHERE chosen IS NOT NULL) AND d.status IN ('published', 'archived')),
ex AS (SELECT * FROM ex_all WHERE workflow_id IN (SELECT workflow_id FROM scope)),
adds AS (SELECT w.* FROM wanted w WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.workflow_id = w.workflow_id AND ex.trigger_path = w.trigger_path)),
owned AS (SELECT workflow_id AS owner, trigger_path FROM ex_all WHERE state = 'active')
SELECT DISTINCT a.workflow_id, a.trigger_path,
       CASE WHEN o.owner IS NULL OR o.owner = a.workflow_id THEN 'add' ELSE 'conflict' END AS action,
       CASE WHEN o.owner IS NULL OR o.owner = a.workflow_id THEN NULL ELSE o.owner END AS owner
FROM adds a LEFT JOIN owned o ON o.trigger_path = a.trigger_path
UNION
SELECT workflow_id, trigger_path, 'archive', NULL FROM ex
WHERE state = 'active' AND NOT EXISTS (SELECT 1 FROM wanted w WHERE w.workflow_id = ex.workflow_id AND w.trigger_path = ex.trigger_path)
UNION
SELECT workflow_id, trigger_path, 'reactivate', NULL FROM ex
WHERE state = 'archived' AND EXISTS (SELECT 1 FROM wanted w WHERE w.workflow_id = ex.workflow_id AND w.trigger_path = ex.trigger_path)
