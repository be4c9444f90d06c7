-- Retries and failures per account and step.
WITH o AS (SELECT DISTINCT * FROM cleanup_outcomes),
a AS (SELECT account_id, step, region, resource, count(*) AS n, bool_or(succeeded) AS ok, arg_min(succeeded, finished_at) AS first FROM o GROUP BY ALL)
SELECT account_id, step, count(*) AS actions, count(*) FILTER (WHERE n > 1) AS retried, count(*) FILTER (WHERE NOT ok) AS never_succeeded,
       avg(CASE WHEN first THEN 1.0 ELSE 0.0 END) AS first_try_share FROM a GROUP BY ALL
