-- Listings with missing page numbers.
WITH r AS (SELECT DISTINCT scope_id, kind, region, parent, page_no FROM api_responses),
g AS (SELECT scope_id, kind, region, parent, count(*) AS n_pages, max(page_no) AS max_page,
             count(*) FILTER (WHERE page_no BETWEEN 1 AND max_page_all) AS in_range FROM (SELECT *, max(page_no) OVER (PARTITION BY scope_id, kind, region, parent) AS max_page_all FROM r) GROUP BY ALL)
SELECT g.scope_id, g.kind, g.region, g.parent, g.n_pages, g.max_page, CAST(g.max_page - g.in_range AS BIGINT) AS missing_count,
       (SELECT CAST(min(x) AS INTEGER) FROM range(1, g.max_page + 1) t(x) WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.scope_id IS NOT DISTINCT FROM g.scope_id AND r.kind = g.kind AND r.region IS NOT DISTINCT FROM g.region AND r.parent IS NOT DISTINCT FROM g.parent AND r.page_no = x)) AS first_missing
FROM g WHERE g.max_page - g.in_range > 0
