-- State versions captured before a version of lower serial.
WITH s AS (SELECT DISTINCT ON (state_version_id) * FROM state_docs),
f AS (SELECT a.state_version_id, max(b.captured_at) AS prior_latest FROM s a JOIN s b ON a.org = b.org AND a.workspace_id = b.workspace_id AND a.lineage = b.lineage AND b.serial < a.serial GROUP BY 1)
SELECT s.state_version_id, s.org, s.workspace_id, s.lineage, s.serial, s.captured_at, f.prior_latest FROM s JOIN f USING (state_version_id) WHERE f.prior_latest > s.captured_at
