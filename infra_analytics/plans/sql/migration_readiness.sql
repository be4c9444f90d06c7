-- Per org: workspaces ready to migrate and the blocking reasons of the rest.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1), cur_prj AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY page_no DESC, pos DESC) AS rn FROM tf_projects) WHERE rn = 1), tw AS (SELECT w.*, CASE WHEN p.id IS NULL THEN 'default-project' ELSE p.name END AS target_project FROM cur_ws w LEFT JOIN cur_prj p ON p.org = w.org AND p.id = w.project_id),
nc AS (SELECT org, name, count(*) AS n FROM cur_prj GROUP BY ALL),
st AS (SELECT tw.*, coalesce(e.n, CASE WHEN tw.target_project = 'default-project' THEN coalesce(d.n, 0) ELSE 0 END) AS n
       FROM tw LEFT JOIN nc e ON e.org = tw.org AND e.name = tw.target_project
               LEFT JOIN nc d ON d.org = tw.org AND d.name = 'Default Project'),
plan AS (SELECT *, CASE WHEN n = 1 THEN 'ok' WHEN n = 0 THEN 'no_project' ELSE 'ambiguous_project' END AS status FROM st),
v AS (SELECT DISTINCT ON (var_id) * FROM ws_variables),
exposed AS (SELECT DISTINCT org, workspace_id FROM v WHERE regexp_matches(lower(trim(key)), 'password|secret|key|token|credential') AND NOT coalesce(sensitive, false)),
sd AS (SELECT DISTINCT org, workspace_id FROM state_docs),
j AS (SELECT p.org, p.status, (CASE WHEN (CASE WHEN regexp_matches(terraform_version, '^[0-9]+\.[0-9]+\.[0-9]+') THEN [CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 1) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 2) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 3) AS HUGEINT)] END) IS NULL THEN 'unparsed' WHEN (CASE WHEN regexp_matches(terraform_version, '^[0-9]+\.[0-9]+\.[0-9]+') THEN [CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 1) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 2) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 3) AS HUGEINT)] END) >= [1, 6, 0] THEN 'capped' ELSE 'kept' END) AS vs, s.workspace_id IS NOT NULL AS has_state, x.workspace_id IS NOT NULL AS is_exposed
      FROM plan p LEFT JOIN sd s ON s.org = p.org AND s.workspace_id = p.id LEFT JOIN exposed x ON x.org = p.org AND x.workspace_id = p.id)
SELECT org, count(*) AS workspaces, count(*) FILTER (WHERE status = 'ok') AS plan_ok, count(*) FILTER (WHERE vs = 'unparsed') AS unparsed,
       count(*) FILTER (WHERE NOT has_state) AS no_state, count(*) FILTER (WHERE is_exposed) AS exposed,
       count(*) FILTER (WHERE status = 'ok' AND vs <> 'unparsed' AND has_state AND NOT is_exposed) AS ready
FROM j GROUP BY org
