-- Distinct projects and workspaces per org.
WITH p AS (SELECT org, count(DISTINCT id) AS n FROM tf_projects GROUP BY org),
     w AS (SELECT org, count(DISTINCT id) AS n FROM tf_workspaces GROUP BY org)
SELECT coalesce(p.org, w.org) AS org, coalesce(p.n, 0) AS project_count, coalesce(w.n, 0) AS workspace_count
FROM p FULL OUTER JOIN w ON p.org = w.org
