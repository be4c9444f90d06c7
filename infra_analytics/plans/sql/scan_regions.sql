-- Enabled regions of each account from saved listings.
WITH w AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) AS k FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)) WHERE k = 1) SELECT DISTINCT scope_id AS account_id, json_extract_string(e, '$.RegionName') AS region
FROM (SELECT scope_id, unnest(CAST(json_extract(body, '$.Regions') AS JSON[])) AS e FROM w WHERE kind = 'regions' AND json_valid(body)) WHERE json_extract_string(e, '$.RegionName') IS NOT NULL
