-- Variable counts and ordered keys of each current workspace.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1), v AS (SELECT DISTINCT ON (var_id) * FROM ws_variables),
agg AS (SELECT org, workspace_id, count(*) AS n, count(*) FILTER (WHERE sensitive) AS ns,
               list(key ORDER BY page_no, pos, var_id) AS keys FROM v GROUP BY ALL)
SELECT w.org, w.id, coalesce(a.n, 0) AS variable_count, coalesce(a.ns, 0) AS sensitive_count,
       coalesce(a.keys, []::VARCHAR[]) AS keys
FROM cur_ws w LEFT JOIN agg a ON a.org = w.org AND a.workspace_id = w.id
