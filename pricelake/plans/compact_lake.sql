SELECT s.retailer, s.snapshot_date, count(*) AS row_count
FROM listing_rows l JOIN scrape_runs s USING (run_id)
GROUP BY ALL
