-- One price per product and date: rows of the latest-started run listing
-- the product that day; lowest price, smallest category.
WITH rows AS (
  SELECT s.retailer, s.snapshot_date, s.started_at, l.run_id, l.category,
         trim(regexp_replace(l.product_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS name,
         coalesce(trim(regexp_replace(l.weight, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '') AS pack,
         replace(regexp_replace(l.price, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '£', '') AS ptxt,
         regexp_replace(l.product_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS ntrim
  FROM listing_rows l JOIN scrape_runs s USING (run_id)
), priced AS (
  SELECT *, CAST(ptxt AS DOUBLE) AS price FROM rows
  WHERE regexp_full_match(ptxt, '[0-9]+(\.[0-9]+)?')
    AND ntrim IS NOT NULL AND ntrim <> '' AND ntrim <> 'N/A'
), ranked AS (
  SELECT retailer, name, pack, snapshot_date, run_id,
         row_number() OVER (PARTITION BY retailer, name, pack, snapshot_date
                            ORDER BY started_at DESC, run_id DESC) AS rn
  FROM (SELECT DISTINCT retailer, name, pack, snapshot_date, run_id, started_at FROM priced)
)
SELECT p.retailer, p.name, p.pack, p.snapshot_date, min(p.category) AS category,
       min(p.price) AS price
FROM priced p JOIN ranked r USING (retailer, name, pack, snapshot_date, run_id)
WHERE r.rn = 1
GROUP BY p.retailer, p.name, p.pack, p.snapshot_date
