-- Variable items of every saved variable page, in listing order.
WITH w AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) AS k FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)) WHERE k = 1), it AS (SELECT scope_id, parent, page_no, response_id, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS e, generate_subscripts(CAST(json_extract(body, '$.data') AS JSON[]), 1) - 1 AS pos
  FROM (SELECT * FROM w WHERE kind = 'variables' AND json_valid(body)) WHERE json_extract(body, '$.errors') IS NULL AND json_type(json_extract(body, '$.data')) = 'ARRAY')
SELECT scope_id AS org, parent AS workspace_id, page_no, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '$.attributes.key') AS key, json_extract_string(e, '$.attributes.value') AS value,
       json_extract_string(e, '$.attributes.description') AS description, json_extract_string(e, '$.attributes.category') AS category,
       CASE WHEN json_extract(e, '$.attributes.sensitive') IS NULL THEN false ELSE CAST(json_extract_string(e, '$.attributes.sensitive') AS BOOLEAN) END AS sensitive,
       CASE WHEN json_extract(e, '$.attributes.hcl') IS NULL THEN false ELSE CAST(json_extract_string(e, '$.attributes.hcl') AS BOOLEAN) END AS hcl
FROM it
