WITH src AS (
  SELECT retailer, category, true AS t, enabled, false AS q, false AS r, false AS p
  FROM tracked_categories
  UNION ALL SELECT retailer, unnest(categories), false, NULL, true, false, false FROM scrape_runs
  UNION ALL SELECT DISTINCT s.retailer, l.category, false, NULL::BOOLEAN, false, true, false
            FROM listing_rows l JOIN scrape_runs s USING (run_id)
  UNION ALL SELECT DISTINCT retailer, category, false, NULL::BOOLEAN, false, false, true
            FROM page_snapshots
)
SELECT retailer, category, bool_or(t) AS tracked, bool_or(enabled) AS enabled,
       bool_or(q) AS requested, bool_or(r) AS in_rows, bool_or(p) AS in_pages
FROM src GROUP BY ALL
