-- Targets of each rule from saved listings.
WITH w AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) AS k FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)) WHERE k = 1) SELECT DISTINCT scope_id AS account_id, region, parent AS rule_name, json_extract_string(e, '$.Id') AS target_id
FROM (SELECT scope_id, region, parent, unnest(CAST(json_extract(body, '$.Targets') AS JSON[])) AS e FROM w WHERE kind = 'targets' AND json_valid(body)) WHERE json_extract_string(e, '$.Id') IS NOT NULL
