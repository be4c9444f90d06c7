WITH versions AS (
  SELECT *, lag(state_version_id) OVER w AS previous_version_id
  FROM (SELECT DISTINCT * FROM state_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT')
  WINDOW w AS (PARTITION BY org, workspace_id, lineage ORDER BY serial, captured_at, state_version_id)),
blocks AS (SELECT state_version_id, r, generate_subscripts(rs, 1) AS block, unnest(rs) AS res
  FROM (SELECT state_version_id, 0 AS r, (body->'$.resources')::JSON[] AS rs FROM versions)),
instances AS (SELECT state_version_id, block, res, generate_subscripts(xs, 1) AS place, unnest(xs) AS i
  FROM (SELECT *, (res->'$.instances')::JSON[] AS xs FROM blocks)),
known AS (
  SELECT state_version_id,
    coalesce((res->>'$.module') || '.', '') || CASE WHEN res->>'$.mode' = 'data' THEN 'data.' ELSE '' END
      || (res->>'$.type') || '.' || (res->>'$.name') || coalesce('[' || CASE WHEN json_type(i, '$.index_key') <> 'NULL' THEN (i->'$.index_key')::VARCHAR END || ']', '') AS address,
    (i->'$.attributes')::VARCHAR AS attributes
  FROM instances
  QUALIFY row_number() OVER (PARTITION BY state_version_id, address ORDER BY block DESC, place DESC) = 1),
now AS (SELECT v.state_version_id, address, attributes FROM known k JOIN versions v USING (state_version_id) WHERE previous_version_id IS NOT NULL),
earlier AS (SELECT v.state_version_id, address, attributes FROM known k JOIN versions v ON v.previous_version_id = k.state_version_id),
changes AS (
  SELECT coalesce(n.state_version_id, e.state_version_id) AS state_version_id, coalesce(n.address, e.address) AS address,
    CASE WHEN e.address IS NULL THEN 'added' WHEN n.address IS NULL THEN 'removed' WHEN n.attributes IS DISTINCT FROM e.attributes THEN 'changed' END AS change
  FROM now n FULL JOIN earlier e ON n.state_version_id = e.state_version_id AND n.address = e.address)
SELECT org, workspace_id, state_version_id, previous_version_id, serial, address, change
FROM changes JOIN versions USING (state_version_id) WHERE change IS NOT NULL
