-- Accounts ranked by planned actions.
WITH mr AS (SELECT DISTINCT r.account_id, r.region, r.rule_name FROM event_rules r WHERE starts_with(r.rule_name, 'nimbra-events-') AND EXISTS (SELECT 1 FROM cloud_regions c WHERE c.account_id = r.account_id AND c.region = r.region)), pol AS (SELECT DISTINCT ON (policy_arn) * FROM iam_policies),
rol AS (SELECT DISTINCT ON (role_id) * FROM iam_roles),
mp AS (SELECT account_id, policy_arn, policy_name, path FROM pol WHERE scope = 'Local' AND starts_with(coalesce(path, '/'), '/') AND starts_with(policy_name, 'nimbra-readonly-InvokeBusPolicy')), edges AS (SELECT DISTINCT account_id, role_name, policy_arn FROM (
    SELECT account_id, role_name, unnest(attached_policy_arns) AS policy_arn FROM rol
    UNION ALL SELECT account_id, e.entity_name, policy_arn FROM (SELECT account_id, policy_arn, unnest(entities) AS e FROM pol) WHERE e.entity_type = 'role') WHERE policy_arn IS NOT NULL AND role_name IS NOT NULL), tg AS (SELECT account_id, region, rule_name, list(DISTINCT t ORDER BY t) AS ts FROM (SELECT account_id, region, rule_name, unnest(target_ids) AS t FROM event_rules) WHERE t IS NOT NULL GROUP BY ALL),
rule_act AS (
  SELECT m.account_id, 1 AS step, 'remove_targets' AS action, m.region, m.rule_name AS resource, tg.ts AS dependents, false AS blocked
  FROM mr m JOIN tg USING (account_id, region, rule_name)
  UNION ALL SELECT account_id, 2, 'delete_rule', region, rule_name, []::VARCHAR[], false FROM mr), role_acc AS (SELECT DISTINCT account_id FROM rol WHERE role_name = 'invoke-nimbra-remote-event-bus'),
role_act AS (
  SELECT e.account_id, 3 AS step, 'detach_role_policy' AS action, CAST(NULL AS VARCHAR) AS region, e.role_name AS resource, [e.policy_arn] AS dependents, false AS blocked
  FROM edges e WHERE e.role_name = 'invoke-nimbra-remote-event-bus' AND e.account_id IN (SELECT account_id FROM role_acc)
  UNION ALL SELECT DISTINCT account_id, 4, 'delete_role_policy', NULL, role_name, [p], false
  FROM (SELECT account_id, role_name, unnest(inline_policy_names) AS p FROM rol WHERE role_name = 'invoke-nimbra-remote-event-bus') WHERE p IS NOT NULL
  UNION ALL SELECT account_id, 5, 'delete_role', NULL, 'invoke-nimbra-remote-event-bus', []::VARCHAR[], false FROM role_acc), pol_act AS (
  SELECT e.account_id, 6 AS step, 'detach_role_policy' AS action, CAST(NULL AS VARCHAR) AS region, e.role_name AS resource, [e.policy_arn] AS dependents, false AS blocked
  FROM edges e JOIN mp ON mp.account_id = e.account_id AND mp.policy_arn = e.policy_arn
  UNION ALL SELECT DISTINCT account_id, 7, 'delete_policy_version', NULL, policy_arn, [v.version_id], false
  FROM (SELECT p.account_id, p.policy_arn, unnest(p.versions) AS v FROM pol p JOIN mp USING (account_id, policy_arn)) WHERE NOT coalesce(v.is_default, false) AND v.version_id IS NOT NULL
  UNION ALL SELECT p.account_id, 8, 'delete_policy', NULL, p.policy_arn, []::VARCHAR[],
         coalesce(len(list_filter(p.entities, lambda e: e.entity_type IN ('user', 'group'))) > 0, false)
  FROM pol p JOIN mp USING (account_id, policy_arn)), plan AS (SELECT * FROM rule_act UNION ALL SELECT * FROM role_act
  UNION ALL SELECT * FROM pol_act p WHERE NOT (p.step = 6 AND EXISTS (SELECT 1 FROM role_act r WHERE r.step = 3 AND r.account_id = p.account_id AND r.resource = p.resource AND r.dependents = p.dependents))
  ), a AS (SELECT account_id, count(*) AS actions, count(*) FILTER (WHERE blocked) AS blocked FROM plan GROUP BY 1)
SELECT account_id, actions, blocked, CAST(rank() OVER (ORDER BY actions DESC) AS INTEGER) AS rank FROM a
