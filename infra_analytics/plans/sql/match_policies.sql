-- Customer policies selected for cleanup.
WITH pol AS (SELECT DISTINCT ON (policy_arn) * FROM iam_policies),
rol AS (SELECT DISTINCT ON (role_id) * FROM iam_roles),
mp AS (SELECT account_id, policy_arn, policy_name, path FROM pol WHERE scope = 'Local' AND starts_with(coalesce(path, '/'), '/') AND starts_with(policy_name, 'nimbra-readonly-InvokeBusPolicy')) SELECT * FROM mp
