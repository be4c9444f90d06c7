-- Code host label of each current workspace.
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1)
SELECT org, id, repository, CASE WHEN contains(lower(repository), 'github.com') THEN 'github' WHEN contains(lower(repository), 'gitlab.') THEN 'gitlab' WHEN contains(lower(repository), 'bitbucket.org') THEN 'bitbucket' WHEN contains(lower(repository), 'dev.azure.com') OR contains(lower(repository), 'visualstudio.com') THEN 'azure-devops' ELSE 'unknown' END AS vcs_repo_type FROM cur_ws
