-- Distinct rules deleted per account and UTC day.
SELECT account_id, CAST(timezone('UTC', finished_at) AS DATE) AS day, count(DISTINCT (region, resource)) AS deletions
FROM cleanup_outcomes WHERE step = 2 AND succeeded GROUP BY ALL
