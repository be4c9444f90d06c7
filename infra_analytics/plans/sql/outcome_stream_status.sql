-- Final status of every attempted cleanup action.
WITH o AS (SELECT DISTINCT * FROM cleanup_outcomes)
SELECT account_id, step, region, resource, count(*) AS attempts, bool_or(succeeded) AS succeeded, max(finished_at) AS last_finished_at
FROM o GROUP BY ALL
