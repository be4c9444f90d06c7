-- Resource blocks and instances by mode and type in the latest state of each listed workspace.
WITH s AS (SELECT DISTINCT ON (state_version_id) * FROM state_docs),
w AS (SELECT DISTINCT org, id AS workspace_id FROM tf_workspaces),
r AS (SELECT s.*, row_number() OVER (PARTITION BY org, workspace_id ORDER BY serial DESC, captured_at DESC, state_version_id DESC) AS k
      FROM s SEMI JOIN w USING (org, workspace_id)),
b AS (SELECT org, workspace_id, state_version_id, unnest(CAST(json_extract(body, '$.resources') AS JSON[])) AS r
      FROM r WHERE k = 1 AND json_valid(body) AND json_type(body, '$.resources') = 'ARRAY')
SELECT org, workspace_id, state_version_id, json_extract_string(r, '$.mode') AS mode,
       json_extract_string(r, '$.type') AS resource_type, count(*) AS resources,
       sum(CASE WHEN json_type(r, '$.instances') = 'ARRAY' THEN json_array_length(r, '$.instances') ELSE 0 END) AS instances
FROM b WHERE json_extract_string(r, '$.type') IS NOT NULL GROUP BY ALL
