-- Current workspaces to redact, with their project.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1)
SELECT org, id, name, coalesce(project_id, 'default') AS project FROM cur_ws
