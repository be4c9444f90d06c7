SELECT prefix, account_id, count(*) AS rules, count(*) FILTER (WHERE state = 'ENABLED') AS enabled,
  sum(coalesce(len(list_distinct(target_ids)), 0))::BIGINT AS targets,
  count(*) FILTER (WHERE NOT starts_with(rule_name, 'nimbra-events-')) AS beyond_default
FROM (SELECT account_id, region, rule_name, any_value(state) AS state, any_value(target_ids) AS target_ids FROM event_rules GROUP BY ALL)
SEMI JOIN cloud_regions USING (account_id, region)
JOIN (VALUES ('nimbra-events-'), ('nimbra-')) AS p(prefix) ON starts_with(rule_name, prefix)
GROUP BY ALL
