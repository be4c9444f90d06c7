WITH pages AS (SELECT DISTINCT * FROM rule_scans WHERE kind = 'rules'),
read AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc FROM pages),
listings AS (
  SELECT account_id, region, scan_no, min(fetched_at) AS started_at,
    bool_and(doc IS NOT NULL) AND bool_or(token IS NULL)
    AND coalesce(list_sort(list(DISTINCT token) FILTER (WHERE token IS NOT NULL)), [])
      = coalesce(list_sort(list(DISTINCT doc->>'$.NextToken') FILTER (WHERE doc->>'$.NextToken' IS NOT NULL)), []) AS whole
  FROM read GROUP BY ALL),
latest AS (SELECT * FROM listings WHERE whole QUALIFY row_number() OVER (PARTITION BY account_id, region ORDER BY scan_no DESC) = 1),
listed AS (
  SELECT DISTINCT account_id, region, unnest((doc->'$.Rules')::JSON[])->>'$.Name' AS rule_name
  FROM read JOIN latest USING (account_id, region, scan_no)),
deleted AS (
  SELECT account_id, region, resource AS rule_name, max(finished_at) AS deleted_at
  FROM cleanup_outcomes WHERE step = 2 AND succeeded AND starts_with(resource, 'nimbra-events-') GROUP BY ALL),
rules AS (
  SELECT account_id, region, rule_name FROM deleted
  UNION SELECT account_id, region, rule_name FROM listed WHERE starts_with(rule_name, 'nimbra-events-'))
SELECT r.account_id, r.region, r.rule_name, d.deleted_at, t.scan_no AS checked_scan,
  CASE WHEN d.deleted_at IS NULL THEN 'leftover'
       WHEN t.scan_no IS NULL OR t.started_at <= d.deleted_at THEN 'unchecked'
       WHEN l.rule_name IS NOT NULL THEN 'returned' ELSE 'gone' END AS status
FROM rules r
LEFT JOIN deleted d ON d.account_id = r.account_id AND d.region IS NOT DISTINCT FROM r.region AND d.rule_name = r.rule_name
LEFT JOIN latest t ON t.account_id = r.account_id AND t.region = r.region
LEFT JOIN listed l ON l.account_id = r.account_id AND l.region = r.region AND l.rule_name = r.rule_name
