-- Versions of each policy from saved version listings.
WITH w AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) AS k FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)) WHERE k = 1), p AS (SELECT scope_id, parent, unnest(CAST(json_extract(body, '$.Versions') AS JSON[])) AS e FROM w WHERE kind = 'policy_versions' AND json_valid(body) AND json_type(json_extract(body, '$.Versions')) = 'ARRAY')
SELECT DISTINCT ON (account_id, policy_arn, version_id) * FROM (
  SELECT scope_id AS account_id, parent AS policy_arn, json_extract_string(e, '$.VersionId') AS version_id,
         CAST(json_extract_string(e, '$.IsDefaultVersion') AS BOOLEAN) AS is_default FROM p) WHERE version_id IS NOT NULL
