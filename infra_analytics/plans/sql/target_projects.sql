-- Current projects with their name on the migration target.
WITH cur_prj AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY page_no DESC, pos DESC) AS rn FROM tf_projects) WHERE rn = 1)
SELECT org, id, name, CASE WHEN name = 'Default Project' THEN 'default-project' ELSE name END AS target_name, description FROM cur_prj
