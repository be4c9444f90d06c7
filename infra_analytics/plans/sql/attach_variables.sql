-- Each current workspace with its variables nested in listing order.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1),
v AS (SELECT DISTINCT ON (var_id) * FROM ws_variables),
agg AS (SELECT org, workspace_id, list({'key': key, 'value': value, 'description': description, 'category': category, 'sensitive': sensitive, 'hcl': hcl} ORDER BY page_no, pos, var_id) AS variables FROM v GROUP BY ALL)
SELECT w.org, w.id, coalesce(a.variables, []) AS variables FROM cur_ws w LEFT JOIN agg a ON a.org = w.org AND a.workspace_id = w.id
