-- Workspaces as stored in the exported documents, field for field.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1),
cur_prj AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY page_no DESC, pos DESC) AS rn FROM tf_projects) WHERE rn = 1),
v AS (SELECT DISTINCT ON (var_id) * FROM ws_variables),
agg AS (SELECT org, workspace_id, count(*) AS n, list({'key': key, 'value': value, 'description': description, 'category': category, 'sensitive': sensitive, 'hcl': hcl} ORDER BY page_no, pos, var_id) AS variables FROM v GROUP BY ALL)
SELECT w.org, w.id, w.name, w.description, w.project_id, CASE WHEN p.id IS NULL THEN 'default-project' ELSE p.name END AS project_name,
       CASE WHEN contains(lower(w.repository), 'github.com') THEN 'github' WHEN contains(lower(w.repository), 'gitlab.') THEN 'gitlab' WHEN contains(lower(w.repository), 'bitbucket.org') THEN 'bitbucket' WHEN contains(lower(w.repository), 'dev.azure.com') OR contains(lower(w.repository), 'visualstudio.com') THEN 'azure-devops' ELSE 'unknown' END AS vcs_repo_type, w.repository, w.default_branch, w.working_directory, w.terraform_version, w.tag_names,
       coalesce(a.variables, []) AS variables
FROM cur_ws w LEFT JOIN cur_prj p ON p.org = w.org AND p.id = w.project_id LEFT JOIN agg a ON a.org = w.org AND a.workspace_id = w.id
