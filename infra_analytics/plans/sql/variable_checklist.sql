-- Variables to re-enter, without their values.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1), v AS (SELECT DISTINCT ON (var_id) * FROM ws_variables)
SELECT v.var_id, v.org, v.workspace_id, w.name AS workspace_name, v.page_no, v.pos, v.key, v.category,
       coalesce(v.sensitive, false) AS sensitive, v.description
FROM v JOIN cur_ws w ON w.org = v.org AND w.id = v.workspace_id
