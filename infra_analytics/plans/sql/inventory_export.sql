-- Projects, workspaces and variables written per organisation.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1),
cur_prj AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY page_no DESC, pos DESC) AS rn FROM tf_projects) WHERE rn = 1),
v AS (SELECT DISTINCT ON (var_id) * FROM ws_variables),
agg AS (SELECT org, workspace_id, count(*) AS n, list({'key': key, 'value': value, 'description': description, 'category': category, 'sensitive': sensitive, 'hcl': hcl} ORDER BY page_no, pos, var_id) AS variables FROM v GROUP BY ALL),
pc AS (SELECT org, count(*) AS n FROM cur_prj GROUP BY org),
wc AS (SELECT w.org, count(*) AS n, sum(coalesce(a.n, 0)) AS nv FROM cur_ws w LEFT JOIN agg a ON a.org = w.org AND a.workspace_id = w.id GROUP BY w.org)
SELECT coalesce(pc.org, wc.org) AS org, coalesce(pc.n, 0) AS project_count, coalesce(wc.n, 0) AS workspace_count,
       CAST(coalesce(wc.nv, 0) AS BIGINT) AS variable_count
FROM pc FULL OUTER JOIN wc ON pc.org = wc.org
