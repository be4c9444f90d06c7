-- Project items of saved project pages.
WITH w AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) AS k FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)) WHERE k = 1), it AS (SELECT scope_id, page_no, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS e, generate_subscripts(CAST(json_extract(body, '$.data') AS JSON[]), 1) - 1 AS pos
  FROM w WHERE kind = 'projects' AND json_valid(body) AND json_extract(body, '$.errors') IS NULL)
SELECT scope_id AS org, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.attributes.name') AS name,
       json_extract_string(e, '$.attributes.description') AS description, page_no, CAST(pos AS INTEGER) AS pos
FROM it WHERE json_extract_string(e, '$.id') IS NOT NULL AND json_extract_string(e, '$.attributes.name') IS NOT NULL
