SELECT s.retailer, l.category, s.snapshot_date, count(*) AS row_count,
       count(*) FILTER (WHERE l.price IS NULL
                        OR lower(regexp_replace(l.price, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) IN ('out of stock', 'n/a')) AS unpriced,
       unpriced / row_count AS rate
FROM listing_rows l JOIN scrape_runs s USING (run_id)
GROUP BY ALL
