-- Names shared by two or more current projects of an org.
WITH cur_prj AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY page_no DESC, pos DESC) AS rn FROM tf_projects) WHERE rn = 1)
SELECT org, name, count(*) AS n_projects, list(id ORDER BY id) AS ids FROM cur_prj GROUP BY ALL HAVING count(*) >= 2
