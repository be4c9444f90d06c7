-- Winning values that do not fit the declared type.
WITH files AS (SELECT DISTINCT ON (module_id, path) * FROM module_files WHERE NOT contains(path, '/') AND ends_with(path, '.tf')),
lines AS (SELECT module_id, path, regexp_replace(unnest(string_split(content, chr(10))), chr(13) || '$', '') AS line FROM files),
decl_lines AS (SELECT module_id, path, regexp_extract(line, '^variable +"([^"]+)"', 1) AS name FROM lines WHERE regexp_matches(line, '^variable +"[^"]+"')),
decl AS (SELECT DISTINCT module_id, name FROM decl_lines), b AS (SELECT DISTINCT ON (module_id, seq) module_id, CASE WHEN source = 'env' THEN regexp_replace(name, '^(TF_VAR_|OPENTOFU_VAR_)', '') ELSE name END AS name,
             name AS raw_name, source, seq, value_json, list_position(['default', 'tfvars', 'env', 'var_file', 'cli'], source) AS rnk FROM var_bindings),
res AS (SELECT b.module_id, b.name, arg_max(b.value_json, (b.rnk, b.seq)) AS value_json, arg_max(b.source, (b.rnk, b.seq)) AS source,
               arg_max(b.seq, (b.rnk, b.seq)) AS seq FROM b JOIN decl USING (module_id, name) WHERE b.rnk IS NOT NULL GROUP BY ALL),
numbered AS (SELECT module_id, path, unnest(string_split(content, chr(10))) AS line, generate_subscripts(string_split(content, chr(10)), 1) AS line_no FROM files),
heads AS (SELECT *, regexp_extract(line, '^variable +"([^"]+)"', 1) AS name, regexp_replace(line, '^variable +"[^"]+"', '') AS rest FROM numbered WHERE regexp_matches(line, '^variable +"[^"]+"')),
blocks AS (SELECT h.*, CASE WHEN contains(rest, '{') AND len(replace(rest, '}', '')) <= len(replace(rest, '{', '')) THEN h.line_no
    ELSE coalesce((SELECT min(n.line_no) FROM numbered n WHERE n.module_id = h.module_id AND n.path = h.path AND n.line_no > h.line_no AND starts_with(n.line, '}')), 1000000000) END AS last FROM heads h),
typed AS (SELECT b.module_id, b.path, b.name, b.line_no, arg_min(t.type, t.line_no) AS type FROM blocks b LEFT JOIN (
    SELECT module_id, path, line_no, regexp_extract(line, '^(\s*|variable +"[^"]+"\s*\{\s*)type\s*=\s*"?(\w*)', 2) AS type FROM numbered) t
  ON t.module_id = b.module_id AND t.path = b.path AND t.line_no BETWEEN b.line_no AND b.last AND t.type <> '' GROUP BY ALL),
types AS (SELECT module_id, name, min(type) AS declared_type FROM typed GROUP BY ALL HAVING count(*) = count(type) AND count(DISTINCT type) = 1),
won AS (SELECT module_id, name, declared_type, source, seq, CAST(value_json AS JSON) AS value, json_type(value_json) AS kind
  FROM res JOIN types USING (module_id, name) WHERE declared_type IN ('string', 'number', 'bool') AND json_valid(value_json)),
named AS (SELECT *, CASE kind WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS value_type FROM won WHERE kind <> 'NULL')
SELECT module_id, name, declared_type, source, seq, value_type FROM named WHERE value_type IN ('array', 'object')
  OR (declared_type = 'number' AND value_type <> 'number' AND NOT (value_type = 'string' AND regexp_full_match(value ->> '$', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
  OR (declared_type = 'bool' AND value_type <> 'boolean' AND NOT (value_type = 'string' AND (value ->> '$') IN ('true', 'false')))
