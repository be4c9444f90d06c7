-- Snapshot history of each workspace.
WITH s AS (SELECT DISTINCT ON (org, id, updated_at) org, id, updated_at, terraform_version FROM tf_workspaces),
l AS (SELECT *, lag(terraform_version) OVER (PARTITION BY org, id ORDER BY updated_at) AS prev,
             row_number() OVER (PARTITION BY org, id ORDER BY updated_at) AS k FROM s)
SELECT org, id, count(*) AS snapshots, min(updated_at) AS first_seen, max(updated_at) AS last_seen,
       CAST(sum(CASE WHEN k > 1 AND prev IS DISTINCT FROM terraform_version THEN 1 ELSE 0 END) AS BIGINT) AS version_changes,
       arg_max_null(terraform_version, updated_at) AS current_version
FROM l GROUP BY ALL
