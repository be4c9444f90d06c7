-- Engine version each current workspace runs after migration (threshold 1.6.0, cap 1.5.7).
WITH cur_ws AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY org, id ORDER BY updated_at DESC) AS rn FROM tf_workspaces) WHERE rn = 1)
SELECT org, id, terraform_version, CASE WHEN (CASE WHEN (CASE WHEN regexp_matches(terraform_version, '^[0-9]+\.[0-9]+\.[0-9]+') THEN [CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 1) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 2) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 3) AS HUGEINT)] END) IS NULL THEN 'unparsed' WHEN (CASE WHEN regexp_matches(terraform_version, '^[0-9]+\.[0-9]+\.[0-9]+') THEN [CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 1) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 2) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 3) AS HUGEINT)] END) >= [1, 6, 0] THEN 'capped' ELSE 'kept' END) = 'capped' THEN '1.5.7' ELSE terraform_version END AS target_version, CASE WHEN (CASE WHEN regexp_matches(terraform_version, '^[0-9]+\.[0-9]+\.[0-9]+') THEN [CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 1) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 2) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 3) AS HUGEINT)] END) IS NULL THEN 'unparsed' WHEN (CASE WHEN regexp_matches(terraform_version, '^[0-9]+\.[0-9]+\.[0-9]+') THEN [CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 1) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 2) AS HUGEINT), CAST(regexp_extract(terraform_version, '^([0-9]+)\.([0-9]+)\.([0-9]+)', 3) AS HUGEINT)] END) >= [1, 6, 0] THEN 'capped' ELSE 'kept' END AS version_status FROM cur_ws
