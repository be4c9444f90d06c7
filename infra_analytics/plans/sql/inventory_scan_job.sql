-- Joined workspace inventory from saved organisation pages.
WITH w AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, kind, region, parent, page_no ORDER BY fetched_at DESC, response_id DESC) AS k FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)) WHERE k = 1), it AS (SELECT scope_id, parent, page_no, response_id, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS e, generate_subscripts(CAST(json_extract(body, '$.data') AS JSON[]), 1) - 1 AS pos
  FROM (SELECT * FROM w WHERE kind = 'workspaces' AND json_valid(body)) WHERE json_extract(body, '$.errors') IS NULL AND json_type(json_extract(body, '$.data')) = 'ARRAY'),
sw AS (SELECT scope_id AS org, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.attributes.name') AS name,
       json_extract_string(e, '$.attributes.description') AS description,
       json_extract_string(e, '$.relationships.project.data.id') AS project_id,
       json_extract_string(e, '$.attributes."vcs-repo".identifier') AS repository,
       json_extract_string(e, '$.attributes."vcs-repo".branch') AS default_branch,
       json_extract_string(e, '$.attributes."vcs-repo"."working-directory"') AS working_directory,
       CASE WHEN json_extract(e, '$.attributes."terraform-version"') IS NULL THEN '1.5.0'
            ELSE json_extract_string(e, '$.attributes."terraform-version"') END AS terraform_version,
       CASE WHEN json_extract(e, '$.attributes."tag-names"') IS NULL THEN []::VARCHAR[]
            WHEN json_type(json_extract(e, '$.attributes."tag-names"')) = 'NULL' THEN NULL
            ELSE CAST(json_extract(e, '$.attributes."tag-names"') AS VARCHAR[]) END AS tag_names,
       page_no, CAST(pos AS INTEGER) AS pos
FROM it WHERE json_extract_string(e, '$.id') IS NOT NULL AND json_extract_string(e, '$.attributes.name') IS NOT NULL),
pit AS (SELECT scope_id, page_no, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS e, generate_subscripts(CAST(json_extract(body, '$.data') AS JSON[]), 1) - 1 AS pos
  FROM w WHERE kind = 'projects' AND json_valid(body) AND json_extract(body, '$.errors') IS NULL),
sp AS (SELECT scope_id AS org, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.attributes.name') AS name,
       json_extract_string(e, '$.attributes.description') AS description, page_no, CAST(pos AS INTEGER) AS pos
FROM pit WHERE json_extract_string(e, '$.id') IS NOT NULL AND json_extract_string(e, '$.attributes.name') IS NOT NULL),
vit AS (SELECT scope_id, parent, page_no, response_id, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS e, generate_subscripts(CAST(json_extract(body, '$.data') AS JSON[]), 1) - 1 AS pos
  FROM (SELECT * FROM w WHERE kind = 'variables' AND json_valid(body)) WHERE json_extract(body, '$.errors') IS NULL AND json_type(json_extract(body, '$.data')) = 'ARRAY'),
sv AS (SELECT scope_id AS org, parent AS workspace_id, page_no, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '$.attributes.key') AS key, json_extract_string(e, '$.attributes.value') AS value,
       json_extract_string(e, '$.attributes.description') AS description, json_extract_string(e, '$.attributes.category') AS category,
       CASE WHEN json_extract(e, '$.attributes.sensitive') IS NULL THEN false ELSE CAST(json_extract_string(e, '$.attributes.sensitive') AS BOOLEAN) END AS sensitive,
       CASE WHEN json_extract(e, '$.attributes.hcl') IS NULL THEN false ELSE CAST(json_extract_string(e, '$.attributes.hcl') AS BOOLEAN) END AS hcl
FROM vit WHERE json_extract_string(e, '$.id') IS NOT NULL),
cw AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY page_no DESC, pos DESC) AS k FROM sw) WHERE k = 1),
cp AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY page_no DESC, pos DESC) AS k FROM sp) WHERE k = 1),
vc AS (SELECT org, workspace_id, count(*) AS n, count(*) FILTER (WHERE coalesce(sensitive, false)) AS ns FROM sv GROUP BY ALL)
SELECT w.org, w.id, w.name, w.description, w.project_id, CASE WHEN p.id IS NULL THEN 'default-project' ELSE p.name END AS project_name,
       CASE WHEN contains(lower(w.repository), 'github.com') THEN 'github' WHEN contains(lower(w.repository), 'gitlab.') THEN 'gitlab' WHEN contains(lower(w.repository), 'bitbucket.org') THEN 'bitbucket' WHEN contains(lower(w.repository), 'dev.azure.com') OR contains(lower(w.repository), 'visualstudio.com') THEN 'azure-devops' ELSE 'unknown' END AS vcs_repo_type,
       w.repository, w.default_branch, w.working_directory, w.terraform_version, w.tag_names,
       coalesce(vc.n, 0) AS variable_count, coalesce(vc.ns, 0) AS sensitive_count
FROM cw w LEFT JOIN cp p ON p.org = w.org AND p.id = w.project_id LEFT JOIN vc ON vc.org = w.org AND vc.workspace_id = w.id
