WITH pages AS (SELECT DISTINCT * FROM rule_scans),
read AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc FROM pages),
listings AS (
  SELECT account_id, region, scan_no,
    bool_and(doc IS NOT NULL) AND bool_or(token IS NULL)
    AND coalesce(list_sort(list(DISTINCT token) FILTER (WHERE token IS NOT NULL)), [])
      = coalesce(list_sort(list(DISTINCT doc->>'$.NextToken') FILTER (WHERE doc->>'$.NextToken' IS NOT NULL)), []) AS whole
  FROM read WHERE kind = 'rules' GROUP BY ALL),
latest AS (SELECT account_id, region, max(scan_no) AS listing_scan FROM listings WHERE whole GROUP BY ALL),
rules AS (SELECT DISTINCT account_id, region, scan_no, unnest((doc->'$.Rules')::JSON[])->>'$.Name' AS rule_name FROM read WHERE kind = 'rules' AND doc IS NOT NULL),
seen AS (SELECT account_id, region, rule_name, max(scan_no) AS last_seen_scan FROM rules JOIN listings USING (account_id, region, scan_no) WHERE whole GROUP BY ALL),
targets AS (
  SELECT DISTINCT account_id, region, rule_name, unnest((doc->'$.Targets')::JSON[])->>'$.Id' AS target_id, scan_no AS targets_scan
  FROM (SELECT *, max(scan_no) OVER (PARTITION BY account_id, region, rule_name) AS newest FROM read WHERE kind = 'targets' AND rule_name IS NOT NULL)
  WHERE scan_no = newest AND doc IS NOT NULL)
SELECT account_id, region, rule_name, target_id, targets_scan, listing_scan, last_seen_scan
FROM targets JOIN latest USING (account_id, region) LEFT JOIN seen USING (account_id, region, rule_name)
WHERE target_id IS NOT NULL AND listing_scan >= targets_scan AND last_seen_scan IS DISTINCT FROM listing_scan
