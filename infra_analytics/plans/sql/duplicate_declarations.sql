-- Names declared more than once in a module.
WITH files AS (SELECT DISTINCT ON (module_id, path) * FROM module_files WHERE NOT contains(path, '/') AND ends_with(path, '.tf')),
lines AS (SELECT module_id, path, regexp_replace(unnest(string_split(content, chr(10))), chr(13) || '$', '') AS line FROM files),
decl_lines AS (SELECT module_id, path, regexp_extract(line, '^variable +"([^"]+)"', 1) AS name FROM lines WHERE regexp_matches(line, '^variable +"[^"]+"')),
decl AS (SELECT DISTINCT module_id, name FROM decl_lines) SELECT module_id, name, count(*) AS declarations, list(DISTINCT path ORDER BY path) AS files FROM decl_lines GROUP BY ALL HAVING count(*) > 1
