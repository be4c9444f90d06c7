-- Current workspaces whose project link is missing or unknown.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1), cur_prj AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY page_no DESC, pos DESC) AS rn FROM tf_projects) WHERE rn = 1)
SELECT w.org, w.id, w.name, w.project_id,
       CASE WHEN w.project_id IS NULL THEN 'null_project' WHEN w.project_id = '' THEN 'empty_project' ELSE 'unknown_project' END AS reason
FROM cur_ws w WHERE NOT EXISTS (SELECT 1 FROM cur_prj p WHERE p.org = w.org AND p.id = w.project_id)
