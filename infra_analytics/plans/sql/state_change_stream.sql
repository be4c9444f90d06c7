-- Newest state version per workspace with the count of versions seen.
WITH s AS (SELECT DISTINCT ON (state_version_id) * FROM state_docs),
r AS (SELECT *, row_number() OVER (PARTITION BY org, workspace_id ORDER BY serial DESC, captured_at DESC, state_version_id DESC) AS k,
             count(*) OVER (PARTITION BY org, workspace_id) AS version_count FROM s)
SELECT org, workspace_id, state_version_id, serial, lineage, captured_at, version_count FROM r WHERE k = 1
