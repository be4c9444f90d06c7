-- Event rules per account and region from saved listings.
WITH w AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) AS k FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)) WHERE k = 1) SELECT DISTINCT scope_id AS account_id, region, json_extract_string(e, '$.Name') AS rule_name
FROM (SELECT scope_id, region, unnest(CAST(json_extract(body, '$.Rules') AS JSON[])) AS e FROM w WHERE kind = 'rules' AND json_valid(body)) WHERE json_extract_string(e, '$.Name') IS NOT NULL
