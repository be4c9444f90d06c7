-- State keys shared by several current workspaces.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1)
SELECT 'workspaces/' || name || '/terraform.tfstate' AS state_key, count(*) AS n_workspaces, list(DISTINCT org ORDER BY org) AS orgs
FROM cur_ws GROUP BY 1 HAVING count(*) >= 2
