WITH r AS (
  SELECT s.retailer, s.snapshot_date, s.started_at, l.*,
         regexp_replace(l.product_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS ntrim, regexp_replace(l.price, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS ptrim
  FROM listing_rows l LEFT JOIN scrape_runs s USING (run_id)
)
SELECT retailer, snapshot_date, count(*) AS row_count,
       count(*) FILTER (WHERE product_name IS NULL) AS null_name,
       count(*) FILTER (WHERE ntrim = 'N/A') AS na_name,
       count(*) FILTER (WHERE product_name IS NOT NULL AND ntrim <> product_name) AS untrimmed_name,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE ptrim IN ('Out of Stock', 'N/A')) AS sentinel_price,
       count(*) FILTER (WHERE price IS NOT NULL AND ptrim NOT IN ('Out of Stock', 'N/A')
                        AND NOT regexp_full_match(replace(ptrim, '£', ''), '[0-9]+(\.[0-9]+)?'))
         AS unparsed_price,
       count(*) FILTER (WHERE weight IS NULL) AS null_weight,
       count(*) FILTER (WHERE weight IS NOT NULL AND NOT regexp_matches(weight, '[0-9]'))
         AS no_quantity,
       count(*) FILTER (WHERE loaded_at > started_at + INTERVAL 24 HOUR) AS late_rows
FROM r GROUP BY ALL
