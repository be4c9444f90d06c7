-- Each variable's line in its workspace's variable file, or why it has none.
WITH v AS (SELECT DISTINCT ON (var_id) * FROM ws_variables WHERE (org, workspace_id) IN (SELECT (org, id) FROM tf_workspaces)),
judged AS (SELECT *, CASE
    WHEN (page_no, pos, var_id) < max((page_no, pos, var_id)) OVER (PARTITION BY org, workspace_id, category, key) THEN 'replaced'
    WHEN sensitive THEN 'sensitive'
    WHEN value IS NULL OR (hcl AND regexp_full_match(value, '\s*')) THEN 'no_value'
    WHEN NOT regexp_full_match(key, CASE category WHEN 'env' THEN '[A-Za-z_][A-Za-z0-9_]*' ELSE '[\p{L}_][\p{L}\p{Nd}_-]*' END) THEN 'bad_name'
    ELSE 'carried' END AS status FROM v)
SELECT var_id, org, workspace_id, category, key, status, CASE
  WHEN status <> 'carried' THEN NULL
  WHEN category = 'env' THEN 'export ' || key || '=''' || replace(value, '''', '''\''''') || ''''
  WHEN hcl THEN key || ' = ' || value
  ELSE key || ' = "' || replace(replace(replace(replace(replace(replace(replace(value, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'), '${', '$${'), '%{', '%%{') || '"'
  END AS line FROM judged
