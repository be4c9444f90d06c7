-- Response that counts for each request.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses)
SELECT scope_id, kind, region, parent, page_no, arg_max(response_id, (fetched_at, response_id)) AS winner_id, max(fetched_at) AS fetched_at,
       count(DISTINCT response_id) AS fetches FROM r GROUP BY ALL
