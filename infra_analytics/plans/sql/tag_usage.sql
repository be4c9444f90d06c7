-- Workspaces and raw spellings per org and normalised tag.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1), t AS (SELECT org, id, unnest(tag_names) AS raw FROM cur_ws),
n AS (SELECT org, id, raw, lower(trim(raw)) AS tag FROM t WHERE raw IS NOT NULL)
SELECT org, tag, count(DISTINCT id) AS workspaces, count(DISTINCT raw) AS spellings FROM n WHERE tag <> '' GROUP BY ALL
