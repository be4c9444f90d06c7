-- Planned rule deletions per account and region.
WITH mr AS (SELECT DISTINCT r.account_id, r.region, r.rule_name FROM event_rules r WHERE starts_with(r.rule_name, 'nimbra-events-') AND EXISTS (SELECT 1 FROM cloud_regions c WHERE c.account_id = r.account_id AND c.region = r.region)), r AS (SELECT account_id, region, count(*) AS rules_deleted, list(rule_name ORDER BY rule_name) AS rule_names FROM mr GROUP BY ALL)
SELECT *, CAST(sum(rules_deleted) OVER (PARTITION BY account_id) AS BIGINT) AS total_rules_deleted FROM r
