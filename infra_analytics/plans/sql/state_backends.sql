-- Remote state settings of each current workspace.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1)
SELECT org, id, name, 'tf-migrated-state' AS bucket, 'workspaces/' || name || '/terraform.tfstate' AS state_key,
       'us-west-2' AS region, 'terraform-state-lock' AS lock_table, true AS encrypt FROM cur_ws
