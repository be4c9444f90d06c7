-- Roles with a saved attachment or inline-policy listing.
WITH w AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) AS k FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)) WHERE k = 1) SELECT DISTINCT scope_id AS account_id, parent AS role_name FROM w WHERE kind IN ('role_attachments', 'role_inline') AND parent IS NOT NULL
