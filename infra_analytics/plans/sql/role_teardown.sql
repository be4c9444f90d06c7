-- Detach, inline-policy deletion and deletion of the named role.
WITH pol AS (SELECT DISTINCT ON (policy_arn) * FROM iam_policies),
rol AS (SELECT DISTINCT ON (role_id) * FROM iam_roles),
mp AS (SELECT account_id, policy_arn, policy_name, path FROM pol WHERE scope = 'Local' AND starts_with(coalesce(path, '/'), '/') AND starts_with(policy_name, 'nimbra-readonly-InvokeBusPolicy')), edges AS (SELECT DISTINCT account_id, role_name, policy_arn FROM (
    SELECT account_id, role_name, unnest(attached_policy_arns) AS policy_arn FROM rol
    UNION ALL SELECT account_id, e.entity_name, policy_arn FROM (SELECT account_id, policy_arn, unnest(entities) AS e FROM pol) WHERE e.entity_type = 'role') WHERE policy_arn IS NOT NULL AND role_name IS NOT NULL), role_acc AS (SELECT DISTINCT account_id FROM rol WHERE role_name = 'invoke-nimbra-remote-event-bus'),
role_act AS (
  SELECT e.account_id, 3 AS step, 'detach_role_policy' AS action, CAST(NULL AS VARCHAR) AS region, e.role_name AS resource, [e.policy_arn] AS dependents, false AS blocked
  FROM edges e WHERE e.role_name = 'invoke-nimbra-remote-event-bus' AND e.account_id IN (SELECT account_id FROM role_acc)
  UNION ALL SELECT DISTINCT account_id, 4, 'delete_role_policy', NULL, role_name, [p], false
  FROM (SELECT account_id, role_name, unnest(inline_policy_names) AS p FROM rol WHERE role_name = 'invoke-nimbra-remote-event-bus') WHERE p IS NOT NULL
  UNION ALL SELECT account_id, 5, 'delete_role', NULL, 'invoke-nimbra-remote-event-bus', []::VARCHAR[], false FROM role_acc) SELECT * FROM role_act
