-- Use of each normalised variable key.
WITH v AS (SELECT DISTINCT ON (var_id) * FROM ws_variables)
SELECT lower(trim(key)) AS key, count(DISTINCT org) AS orgs, count(DISTINCT (org, workspace_id)) AS workspaces,
       count(*) AS variables, avg(CASE WHEN sensitive THEN 1.0 ELSE 0.0 END) AS sensitive_share
FROM v GROUP BY 1
