WITH observed AS (
  SELECT s.retailer, trim(regexp_replace(l.product_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS name,
         coalesce(trim(regexp_replace(l.weight, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '') AS pack, s.snapshot_date,
         bool_and(l.price IS NULL OR lower(regexp_replace(l.price, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) IN ('out of stock', 'n/a')) AS is_out
  FROM listing_rows l JOIN scrape_runs s USING (run_id)
  WHERE regexp_replace(l.product_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('', 'N/A')
  GROUP BY ALL
), marked AS (
  SELECT *, lead(snapshot_date) OVER w AS next_date, count(*) FILTER (NOT is_out) OVER w AS spell
  FROM observed WINDOW w AS (PARTITION BY retailer, name, pack ORDER BY snapshot_date)
)
SELECT retailer, name, pack, min(snapshot_date) AS first_out, max(snapshot_date) AS last_out,
       count(*) AS days_out, nullif(greatest(max(next_date), max(snapshot_date)), max(snapshot_date)) AS back_on
FROM marked WHERE is_out GROUP BY retailer, name, pack, spell
