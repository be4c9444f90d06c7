-- Workspaces per org whose plan status is ok versus not.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1), cur_prj AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY page_no DESC, pos DESC) AS rn FROM tf_projects) WHERE rn = 1), tw AS (SELECT w.*, CASE WHEN p.id IS NULL THEN 'default-project' ELSE p.name END AS target_project FROM cur_ws w LEFT JOIN cur_prj p ON p.org = w.org AND p.id = w.project_id),
nc AS (SELECT org, name, count(*) AS n FROM cur_prj GROUP BY ALL),
st AS (SELECT tw.*, coalesce(e.n, CASE WHEN tw.target_project = 'default-project' THEN coalesce(d.n, 0) ELSE 0 END) AS n
       FROM tw LEFT JOIN nc e ON e.org = tw.org AND e.name = tw.target_project
               LEFT JOIN nc d ON d.org = tw.org AND d.name = 'Default Project'),
plan AS (SELECT *, CASE WHEN n = 1 THEN 'ok' WHEN n = 0 THEN 'no_project' ELSE 'ambiguous_project' END AS status FROM st)
SELECT org, count(*) FILTER (WHERE status = 'ok') AS succeeded, count(*) FILTER (WHERE status <> 'ok') AS failed FROM plan GROUP BY org
