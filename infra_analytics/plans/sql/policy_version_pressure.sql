-- Managed policies holding at least four of the five allowed versions.
WITH p AS (SELECT DISTINCT ON (policy_arn) * FROM iam_policies WHERE versions IS NOT NULL),
v AS (SELECT account_id, policy_arn, policy_name,
        len(list_distinct([x.version_id FOR x IN versions IF x.version_id IS NOT NULL])) AS versions,
        len(list_distinct([x.version_id FOR x IN versions IF x.version_id IS NOT NULL AND NOT coalesce(x.is_default, false)])) AS non_default_versions,
        len([x FOR x IN versions IF x.version_id IS NOT NULL AND coalesce(x.is_default, false)]) > 0 AS has_default
      FROM p)
SELECT *, greatest(5 - versions, 0) AS free_versions, versions >= 5 AS at_limit FROM v WHERE versions >= 4
