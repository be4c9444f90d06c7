-- Attachment edges from role-side and policy-side listings, as one set.
WITH w AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) AS k FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)) WHERE k = 1),
ra AS (SELECT scope_id, parent, unnest(CAST(json_extract(body, '$.AttachedPolicies') AS JSON[])) AS e FROM w WHERE kind = 'role_attachments' AND json_valid(body) AND json_type(json_extract(body, '$.AttachedPolicies')) = 'ARRAY'),
pe AS (SELECT * FROM w WHERE kind = 'policy_entities' AND json_valid(body)),
pr AS (SELECT scope_id, parent, unnest(CAST(json_extract(body, '$.PolicyRoles') AS JSON[])) AS e FROM pe WHERE json_type(json_extract(body, '$.PolicyRoles')) = 'ARRAY'),
pu AS (SELECT scope_id, parent, unnest(CAST(json_extract(body, '$.PolicyUsers') AS JSON[])) AS e FROM pe WHERE json_type(json_extract(body, '$.PolicyUsers')) = 'ARRAY'),
pg AS (SELECT scope_id, parent, unnest(CAST(json_extract(body, '$.PolicyGroups') AS JSON[])) AS e FROM pe WHERE json_type(json_extract(body, '$.PolicyGroups')) = 'ARRAY')
SELECT DISTINCT * FROM (
  SELECT scope_id AS account_id, json_extract_string(e, '$.PolicyArn') AS policy_arn, 'role' AS entity_type, parent AS entity_name FROM ra
  UNION ALL SELECT scope_id, parent, 'role', json_extract_string(e, '$.RoleName') FROM pr
  UNION ALL SELECT scope_id, parent, 'user', json_extract_string(e, '$.UserName') FROM pu
  UNION ALL SELECT scope_id, parent, 'group', json_extract_string(e, '$.GroupName') FROM pg)
WHERE policy_arn IS NOT NULL AND entity_name IS NOT NULL
