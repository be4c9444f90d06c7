-- Managed policies from saved policy listings; path is / when absent.
WITH w AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) AS k FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)) WHERE k = 1), p AS (SELECT scope_id, parent, unnest(CAST(json_extract(body, '$.Policies') AS JSON[])) AS e FROM w WHERE kind = 'policies' AND json_valid(body) AND json_type(json_extract(body, '$.Policies')) = 'ARRAY')
SELECT DISTINCT ON (account_id, policy_arn) * FROM (
  SELECT scope_id AS account_id, json_extract_string(e, '$.Arn') AS policy_arn, json_extract_string(e, '$.PolicyName') AS policy_name,
         parent AS scope, CASE WHEN json_extract(e, '$.Path') IS NULL THEN '/' ELSE json_extract_string(e, '$.Path') END AS path
  FROM p) WHERE policy_arn IS NOT NULL
