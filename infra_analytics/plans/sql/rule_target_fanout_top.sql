-- Five matched rules with the most targets per account.
WITH mr AS (SELECT DISTINCT r.account_id, r.region, r.rule_name FROM event_rules r WHERE starts_with(r.rule_name, 'nimbra-events-') AND EXISTS (SELECT 1 FROM cloud_regions c WHERE c.account_id = r.account_id AND c.region = r.region)),
n AS (SELECT account_id, region, rule_name, count(DISTINCT t) AS n FROM (SELECT account_id, region, rule_name, unnest(target_ids) AS t FROM event_rules) GROUP BY ALL),
m AS (SELECT mr.*, coalesce(n.n, 0) AS n_targets FROM mr LEFT JOIN n USING (account_id, region, rule_name)),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n_targets DESC, rule_name, region) AS rank FROM m)
SELECT account_id, CAST(rank AS INTEGER) AS rank, region, rule_name, n_targets FROM r WHERE rank <= 5
