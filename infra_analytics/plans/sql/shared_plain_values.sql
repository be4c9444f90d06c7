-- Non-sensitive, non-blank values set identically in two or more workspaces, each named by its least var_id.
WITH v AS (SELECT DISTINCT ON (var_id) * FROM ws_variables),
p AS (SELECT var_id, value, org, (org, workspace_id) AS ws, key FROM v
      WHERE NOT coalesce(sensitive, false) AND value IS NOT NULL AND trim(value) <> '')
SELECT min(var_id) AS first_var_id, count(DISTINCT ws) AS workspaces, count(DISTINCT org) AS orgs, count(DISTINCT key) AS keys,
       count(*) AS variables, min(key) AS first_key
FROM p GROUP BY value HAVING count(DISTINCT ws) >= 2
