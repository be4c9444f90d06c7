-- Attachments seen from only one side.
WITH pol AS (SELECT DISTINCT ON (policy_arn) * FROM iam_policies), rol AS (SELECT DISTINCT ON (role_id) * FROM iam_roles),
r AS (SELECT DISTINCT account_id, role_name, unnest(attached_policy_arns) AS policy_arn FROM rol),
p AS (SELECT DISTINCT account_id, e.entity_name AS role_name, policy_arn FROM (SELECT account_id, policy_arn, unnest(entities) AS e FROM pol) WHERE e.entity_type = 'role')
SELECT *, 'role' AS seen_from FROM (SELECT * FROM r EXCEPT SELECT * FROM p)
UNION ALL SELECT *, 'policy' FROM (SELECT * FROM p EXCEPT SELECT * FROM r)
