-- Each workspace at its latest snapshot.
SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS k FROM tf_workspaces) WHERE k = 1
