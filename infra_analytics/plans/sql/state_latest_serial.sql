-- Newest state version of each workspace by serial.
WITH s AS (SELECT DISTINCT ON (state_version_id) * FROM state_docs),
r AS (SELECT *, row_number() OVER (PARTITION BY org, workspace_id ORDER BY serial DESC, captured_at DESC, state_version_id DESC) AS k FROM s),
c AS (SELECT org, workspace_id, count(*) AS version_count, count(DISTINCT lineage) AS lineage_count FROM s GROUP BY ALL)
SELECT r.org, r.workspace_id, r.state_version_id AS latest_version_id, r.serial, r.lineage, r.captured_at, c.version_count, c.lineage_count
FROM r JOIN c USING (org, workspace_id) WHERE k = 1
