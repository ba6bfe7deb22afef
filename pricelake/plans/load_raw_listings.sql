SELECT s.retailer, s.snapshot_date,
       CASE WHEN s.run_id IS NULL THEN 'no_run'
            WHEN l.product_name IS NULL OR regexp_replace(l.product_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'N/A') THEN 'no_name'
            ELSE 'valid' END AS status,
       count(*) AS row_count
FROM listing_rows l LEFT JOIN scrape_runs s USING (run_id)
GROUP BY ALL
