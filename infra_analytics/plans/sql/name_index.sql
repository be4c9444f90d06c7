-- Target names to least source id, for projects and workspaces.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1), cur_prj AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY page_no DESC, pos DESC) AS rn FROM tf_projects) WHERE rn = 1),
u AS (SELECT org, 'project' AS kind, CASE WHEN name = 'Default Project' THEN 'default-project' ELSE name END AS name, id FROM cur_prj
      UNION ALL SELECT org, 'workspace', name, id FROM cur_ws)
SELECT org, kind, name, min(id) AS id, count(DISTINCT id) AS n_ids FROM u GROUP BY ALL
