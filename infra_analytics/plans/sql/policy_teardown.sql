-- Role detaches, old-version deletion and deletion of matched policies.
WITH pol AS (SELECT DISTINCT ON (policy_arn) * FROM iam_policies),
rol AS (SELECT DISTINCT ON (role_id) * FROM iam_roles),
mp AS (SELECT account_id, policy_arn, policy_name, path FROM pol WHERE scope = 'Local' AND starts_with(coalesce(path, '/'), '/') AND starts_with(policy_name, 'nimbra-readonly-InvokeBusPolicy')), edges AS (SELECT DISTINCT account_id, role_name, policy_arn FROM (
    SELECT account_id, role_name, unnest(attached_policy_arns) AS policy_arn FROM rol
    UNION ALL SELECT account_id, e.entity_name, policy_arn FROM (SELECT account_id, policy_arn, unnest(entities) AS e FROM pol) WHERE e.entity_type = 'role') WHERE policy_arn IS NOT NULL AND role_name IS NOT NULL), pol_act AS (
  SELECT e.account_id, 6 AS step, 'detach_role_policy' AS action, CAST(NULL AS VARCHAR) AS region, e.role_name AS resource, [e.policy_arn] AS dependents, false AS blocked
  FROM edges e JOIN mp ON mp.account_id = e.account_id AND mp.policy_arn = e.policy_arn
  UNION ALL SELECT DISTINCT account_id, 7, 'delete_policy_version', NULL, policy_arn, [v.version_id], false
  FROM (SELECT p.account_id, p.policy_arn, unnest(p.versions) AS v FROM pol p JOIN mp USING (account_id, policy_arn)) WHERE NOT coalesce(v.is_default, false) AND v.version_id IS NOT NULL
  UNION ALL SELECT p.account_id, 8, 'delete_policy', NULL, p.policy_arn, []::VARCHAR[],
         coalesce(len(list_filter(p.entities, lambda e: e.entity_type IN ('user', 'group'))) > 0, false)
  FROM pol p JOIN mp USING (account_id, policy_arn)) SELECT * FROM pol_act
