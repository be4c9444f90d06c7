-- Projects listed under several names, with the name at the latest listing.
WITH p AS (SELECT DISTINCT org, id, name, page_no, pos FROM tf_projects),
cur AS (SELECT org, id, arg_max(name, page_no * 1000000 + pos) AS current_name, count(DISTINCT name) AS names FROM p GROUP BY ALL)
SELECT c.org, c.id, c.names, c.current_name,
       (SELECT list(DISTINCT x.name ORDER BY x.name) FROM p x WHERE x.org = c.org AND x.id = c.id AND x.name <> c.current_name) AS previous_names
FROM cur c WHERE c.names >= 2
