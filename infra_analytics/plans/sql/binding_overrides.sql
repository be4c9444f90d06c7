-- Winner and overridden layers of names bound in several layers.
WITH files AS (SELECT DISTINCT ON (module_id, path) * FROM module_files WHERE NOT contains(path, '/') AND ends_with(path, '.tf')),
lines AS (SELECT module_id, path, regexp_replace(unnest(string_split(content, chr(10))), chr(13) || '$', '') AS line FROM files),
decl_lines AS (SELECT module_id, path, regexp_extract(line, '^variable +"([^"]+)"', 1) AS name FROM lines WHERE regexp_matches(line, '^variable +"[^"]+"')),
decl AS (SELECT DISTINCT module_id, name FROM decl_lines), b AS (SELECT DISTINCT ON (module_id, seq) module_id, CASE WHEN source = 'env' THEN regexp_replace(name, '^(TF_VAR_|OPENTOFU_VAR_)', '') ELSE name END AS name,
             name AS raw_name, source, seq, value_json, list_position(['default', 'tfvars', 'env', 'var_file', 'cli'], source) AS rnk FROM var_bindings),
res AS (SELECT b.module_id, b.name, arg_max(b.value_json, (b.rnk, b.seq)) AS value_json, arg_max(b.source, (b.rnk, b.seq)) AS source,
               arg_max(b.seq, (b.rnk, b.seq)) AS seq FROM b JOIN decl USING (module_id, name) WHERE b.rnk IS NOT NULL GROUP BY ALL),
l AS (SELECT DISTINCT b.module_id, b.name, b.source, b.rnk FROM b JOIN decl USING (module_id, name) WHERE b.rnk IS NOT NULL)
SELECT l.module_id, l.name, r.source AS winner_source, count(*) AS n_sources,
       list(l.source ORDER BY l.rnk) FILTER (WHERE l.source <> r.source) AS overridden
FROM l JOIN res r USING (module_id, name) GROUP BY ALL HAVING count(*) >= 2
