WITH winners AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
  FROM api_responses
  QUALIFY row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) = 1),
pages AS (
  SELECT scope_id, kind, region, parent, page_no, doc,
    doc IS NOT NULL AND json_type(doc, '$.errors') IS NULL AS readable,
    coalesce(doc->>'$.links.next' IS NOT NULL OR doc->>'$.NextToken' IS NOT NULL OR doc->>'$.IsTruncated' = 'true', false) AS more
  FROM winners),
spans AS (SELECT scope_id, kind, region, parent, max(page_no) AS last_page FROM pages GROUP BY ALL),
wanted AS (
  SELECT scope_id, kind, region, parent, unnest(range(1, last_page))::INT AS page_no FROM spans
  UNION SELECT scope_id, kind, region, parent, page_no + 1 FROM pages WHERE more AND page_no >= 0),
called AS (
  SELECT scope_id, 'variables' AS kind, NULL::VARCHAR AS region, unnest((doc->'$.data')::JSON[])->>'$.id' AS parent
  FROM pages WHERE readable AND kind = 'workspaces'
  UNION SELECT scope_id, 'targets', region, unnest((doc->'$.Rules')::JSON[])->>'$.Name' FROM pages WHERE readable AND kind = 'rules'
  UNION SELECT scope_id, k, NULL, p->>'$.Arn'
  FROM (SELECT scope_id, unnest((doc->'$.Policies')::JSON[]) AS p FROM pages WHERE readable AND kind = 'policies'),
    (VALUES ('policy_entities'), ('policy_versions')) AS t(k)
  WHERE starts_with(p->>'$.PolicyName', 'nimbra-readonly-InvokeBusPolicy')),
called_regions AS (
  SELECT DISTINCT scope_id, 'rules' AS kind, unnest((doc->'$.Regions')::JSON[])->>'$.RegionName' AS region, NULL::VARCHAR AS parent
  FROM pages WHERE readable AND kind = 'regions'),
never AS (SELECT * FROM called WHERE parent IS NOT NULL UNION SELECT * FROM called_regions WHERE region IS NOT NULL)
SELECT scope_id, kind, region, parent, page_no, 'bad_response' AS reason FROM pages WHERE NOT readable
UNION ALL
SELECT scope_id, kind, region, parent, page_no, 'missing_page' FROM wanted w
WHERE NOT EXISTS (FROM pages p WHERE p.scope_id = w.scope_id AND p.kind = w.kind AND p.region IS NOT DISTINCT FROM w.region
  AND p.parent IS NOT DISTINCT FROM w.parent AND p.page_no = w.page_no)
UNION ALL
SELECT scope_id, kind, region, parent, 1, 'never_requested' FROM never n
WHERE NOT EXISTS (FROM spans p WHERE p.scope_id = n.scope_id AND p.kind = n.kind AND p.region IS NOT DISTINCT FROM n.region
  AND p.parent IS NOT DISTINCT FROM n.parent)
