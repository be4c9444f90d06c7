-- Secret-looking variables not marked sensitive.
WITH v AS (SELECT DISTINCT ON (var_id) * FROM ws_variables)
SELECT var_id, org, workspace_id, key, sensitive, (value IS NOT NULL AND value <> '') AS has_value FROM v
WHERE regexp_matches(lower(trim(key)), 'password|secret|key|token|credential') AND NOT coalesce(sensitive, false)
