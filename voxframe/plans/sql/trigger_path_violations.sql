-- Trigger nodes with a bad or repeated path.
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
, tn AS (
  SELECT definition_id, node_id, pos, json_type(data, '$.trigger_path') = 'VARCHAR' AS is_str,
         CASE WHEN json_type(data, '$.trigger_path') = 'VARCHAR' THEN data ->> '$.trigger_path' END AS trigger_path
  FROM nodes WHERE node_type = 'trigger'),
r AS (
  SELECT *, CASE WHEN NOT COALESCE(is_str, false) THEN 'not_a_string'
                 WHEN length(trigger_path) > 36 THEN 'too_long'
                 WHEN NOT regexp_full_match(trigger_path, '[A-Za-z0-9_-]+') THEN 'bad_characters'
                 WHEN is_str AND row_number() OVER (PARTITION BY definition_id, trigger_path ORDER BY pos) > 1 THEN 'duplicate' END AS rule
  FROM tn)
SELECT definition_id, node_id, trigger_path, rule FROM r WHERE rule IS NOT NULL
