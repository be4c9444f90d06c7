WITH cur AS (
  SELECT org, id AS workspace_id, 'workspaces/' || name || '/terraform.tfstate' AS state_key
  FROM tf_workspaces QUALIFY row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) = 1),
newest AS (
  SELECT * FROM state_docs
  QUALIFY row_number() OVER (PARTITION BY org, workspace_id ORDER BY serial DESC, captured_at DESC, state_version_id DESC) = 1),
judged AS (
  SELECT c.org, c.workspace_id, n.state_version_id, n.serial, c.state_key, n.body,
    CASE WHEN n.state_version_id IS NULL THEN 'no_state'
         WHEN NOT json_valid(n.body) OR json_type(n.body) <> 'OBJECT' THEN 'invalid_state'
         WHEN count(*) OVER (PARTITION BY c.state_key) > 1 THEN 'key_collision' ELSE 'moved' END AS status
  FROM cur c LEFT JOIN newest n USING (org, workspace_id))
SELECT org, workspace_id, state_version_id, serial, state_key,
  CASE WHEN status = 'moved' THEN coalesce(list_sum(list_transform((body->'$.resources')::JSON[], lambda r: coalesce(json_array_length(r, '$.instances'), 0))), 0)::BIGINT END AS instances,
  status
FROM judged
