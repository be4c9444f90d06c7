-- Prefixed rules in enabled regions.
WITH mr AS (SELECT DISTINCT r.account_id, r.region, r.rule_name FROM event_rules r WHERE starts_with(r.rule_name, 'nimbra-events-') AND EXISTS (SELECT 1 FROM cloud_regions c WHERE c.account_id = r.account_id AND c.region = r.region)) SELECT * FROM mr
