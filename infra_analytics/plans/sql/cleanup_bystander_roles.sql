-- Roles that stay but lose policies in the cleanup.
WITH edges AS (
  SELECT account_id, role_name, unnest(attached_policy_arns) AS arn FROM iam_roles
  UNION SELECT account_id, e.entity_name, policy_arn FROM (SELECT account_id, policy_arn, unnest(entities) AS e FROM iam_policies) WHERE e.entity_type = 'role'),
selected AS (SELECT DISTINCT account_id, policy_arn FROM iam_policies
  WHERE scope = 'Local' AND starts_with(coalesce(path, '/'), '/') AND starts_with(policy_name, 'nimbra-readonly-InvokeBusPolicy')),
inline AS (SELECT account_id, role_name, count(DISTINCT name) AS n
  FROM (SELECT account_id, role_name, unnest(inline_policy_names) AS name FROM iam_roles) GROUP BY ALL),
held AS (SELECT e.account_id, e.role_name, list_sort(list(arn) FILTER (s.policy_arn IS NOT NULL)) AS lost_policies, count(*) FILTER (s.policy_arn IS NULL) AS kept_policies
  FROM edges e LEFT JOIN selected s ON s.account_id = e.account_id AND s.policy_arn = e.arn WHERE arn IS NOT NULL AND role_name IS NOT NULL GROUP BY ALL)
SELECT account_id, role_name, lost_policies, kept_policies, coalesce(n, 0) AS inline_policies, kept_policies + coalesce(n, 0) = 0 AS left_bare
FROM held LEFT JOIN inline USING (account_id, role_name)
WHERE len(lost_policies) > 0 AND NOT (role_name = 'invoke-nimbra-remote-event-bus'
  AND account_id IN (SELECT account_id FROM iam_roles WHERE role_name = 'invoke-nimbra-remote-event-bus'))
