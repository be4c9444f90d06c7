-- Per-workspace migration plan with variable counts.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1), cur_prj AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY page_no DESC, pos DESC) AS rn FROM tf_projects) WHERE rn = 1), tw AS (SELECT w.*, CASE WHEN p.id IS NULL THEN 'default-project' ELSE p.name END AS target_project FROM cur_ws w LEFT JOIN cur_prj p ON p.org = w.org AND p.id = w.project_id),
nc AS (SELECT org, name, count(*) AS n FROM cur_prj GROUP BY ALL),
st AS (SELECT tw.*, coalesce(e.n, CASE WHEN tw.target_project = 'default-project' THEN coalesce(d.n, 0) ELSE 0 END) AS n
       FROM tw LEFT JOIN nc e ON e.org = tw.org AND e.name = tw.target_project
               LEFT JOIN nc d ON d.org = tw.org AND d.name = 'Default Project'),
plan AS (SELECT *, CASE WHEN n = 1 THEN 'ok' WHEN n = 0 THEN 'no_project' ELSE 'ambiguous_project' END AS status FROM st),
v AS (SELECT DISTINCT ON (var_id) * FROM ws_variables),
vc AS (SELECT org, workspace_id, count(*) AS n, count(*) FILTER (WHERE sensitive) AS ns FROM v GROUP BY ALL)
SELECT p.org, p.id AS workspace_id, p.name, p.target_project, p.status, CASE WHEN contains(lower(p.repository), 'github.com') THEN 'github' WHEN contains(lower(p.repository), 'gitlab.') THEN 'gitlab' WHEN contains(lower(p.repository), 'bitbucket.org') THEN 'bitbucket' WHEN contains(lower(p.repository), 'dev.azure.com') OR contains(lower(p.repository), 'visualstudio.com') THEN 'azure-devops' ELSE 'unknown' END AS vcs_type,
       p.repository, p.default_branch, p.working_directory, CASE WHEN (CASE WHEN (CASE WHEN regexp_matches(p.terraform_version, '^[0-9]+\.[0-9]+\.[0-9]+') THEN [CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 1) AS HUGEINT), CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 2) AS HUGEINT), CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 3) AS HUGEINT)] END) IS NULL THEN 'unparsed' WHEN (CASE WHEN regexp_matches(p.terraform_version, '^[0-9]+\.[0-9]+\.[0-9]+') THEN [CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 1) AS HUGEINT), CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 2) AS HUGEINT), CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 3) AS HUGEINT)] END) >= [1, 6, 0] THEN 'capped' ELSE 'kept' END) = 'capped' THEN '1.5.7' ELSE p.terraform_version END AS target_version,
       CASE WHEN (CASE WHEN regexp_matches(p.terraform_version, '^[0-9]+\.[0-9]+\.[0-9]+') THEN [CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 1) AS HUGEINT), CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 2) AS HUGEINT), CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 3) AS HUGEINT)] END) IS NULL THEN 'unparsed' WHEN (CASE WHEN regexp_matches(p.terraform_version, '^[0-9]+\.[0-9]+\.[0-9]+') THEN [CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 1) AS HUGEINT), CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 2) AS HUGEINT), CAST(regexp_extract(p.terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 3) AS HUGEINT)] END) >= [1, 6, 0] THEN 'capped' ELSE 'kept' END AS version_status,
       coalesce(p.tag_names, []::VARCHAR[]) AS tags, CAST(NULL AS VARCHAR) AS vcs_integration_id,
       coalesce(vc.n, 0) AS variable_count, coalesce(vc.ns, 0) AS sensitive_count
FROM plan p LEFT JOIN vc ON vc.org = p.org AND vc.workspace_id = p.id
