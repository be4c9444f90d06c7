-- Target removal and deletion of each matched rule.
WITH mr AS (SELECT DISTINCT r.account_id, r.region, r.rule_name FROM event_rules r WHERE starts_with(r.rule_name, 'nimbra-events-') AND EXISTS (SELECT 1 FROM cloud_regions c WHERE c.account_id = r.account_id AND c.region = r.region)), tg AS (SELECT account_id, region, rule_name, list(DISTINCT t ORDER BY t) AS ts FROM (SELECT account_id, region, rule_name, unnest(target_ids) AS t FROM event_rules) WHERE t IS NOT NULL GROUP BY ALL),
rule_act AS (
  SELECT m.account_id, 1 AS step, 'remove_targets' AS action, m.region, m.rule_name AS resource, tg.ts AS dependents, false AS blocked
  FROM mr m JOIN tg USING (account_id, region, rule_name)
  UNION ALL SELECT account_id, 2, 'delete_rule', region, rule_name, []::VARCHAR[], false FROM mr) SELECT * FROM rule_act
