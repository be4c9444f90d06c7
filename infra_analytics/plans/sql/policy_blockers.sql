-- Matched policies still held by users or groups.
WITH pol AS (SELECT DISTINCT ON (policy_arn) * FROM iam_policies),
rol AS (SELECT DISTINCT ON (role_id) * FROM iam_roles),
mp AS (SELECT account_id, policy_arn, policy_name, path FROM pol WHERE scope = 'Local' AND starts_with(coalesce(path, '/'), '/') AND starts_with(policy_name, 'nimbra-readonly-InvokeBusPolicy')),
e AS (SELECT p.account_id, p.policy_arn, unnest(p.entities) AS e FROM pol p JOIN mp USING (account_id, policy_arn)),
h AS (SELECT account_id, policy_arn,
        coalesce(list(DISTINCT e.entity_name ORDER BY e.entity_name) FILTER (WHERE e.entity_type = 'user'), []::VARCHAR[]) AS users,
        coalesce(list(DISTINCT e.entity_name ORDER BY e.entity_name) FILTER (WHERE e.entity_type = 'group'), []::VARCHAR[]) AS groups
      FROM e GROUP BY ALL)
SELECT * FROM h WHERE len(users) > 0 OR len(groups) > 0
