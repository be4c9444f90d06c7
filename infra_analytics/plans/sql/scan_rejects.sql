-- Winning pages and items that cannot be scanned, with the reason.
WITH w AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) AS k FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)) WHERE k = 1),
pages AS (SELECT response_id, scope_id, kind, parent, page_no, CAST(NULL AS INTEGER) AS pos,
          CASE WHEN NOT json_valid(body) THEN 'invalid_json'
               WHEN kind IN ('projects', 'workspaces', 'variables') AND json_extract(body, '$.errors') IS NOT NULL THEN 'error_body'
               WHEN kind IN ('projects', 'workspaces', 'variables') AND coalesce(json_type(json_extract(body, '$.data')), '') <> 'ARRAY' THEN 'missing_array' END AS reason
          FROM w),
ok AS (SELECT w.* FROM w JOIN pages USING (response_id) WHERE pages.reason IS NULL AND w.kind IN ('projects', 'workspaces', 'variables')),
it AS (SELECT response_id, scope_id, kind, parent, page_no, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS e,
              generate_subscripts(CAST(json_extract(body, '$.data') AS JSON[]), 1) - 1 AS pos FROM ok)
SELECT * FROM pages WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, scope_id, kind, parent, page_no, CAST(pos AS INTEGER),
       CASE WHEN json_extract_string(e, '$.id') IS NULL THEN 'missing_id' ELSE 'missing_name' END
FROM it WHERE json_extract_string(e, '$.id') IS NULL
   OR (kind IN ('projects', 'workspaces') AND json_extract_string(e, '$.attributes.name') IS NULL)
