WITH rows AS (
  SELECT s.retailer, s.snapshot_date, s.started_at, l.run_id,
         trim(regexp_replace(l.product_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS name,
         coalesce(trim(regexp_replace(l.weight, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '') AS pack,
         replace(regexp_replace(l.price, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '£', '') AS ptxt,
         regexp_replace(l.product_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS ntrim
  FROM listing_rows l JOIN scrape_runs s USING (run_id)
), per_run AS (
  SELECT retailer, name, pack, snapshot_date, run_id, started_at,
         min(CAST(ptxt AS DOUBLE)) AS run_price
  FROM rows
  WHERE regexp_full_match(ptxt, '[0-9]+(\.[0-9]+)?')
    AND ntrim IS NOT NULL AND ntrim <> '' AND ntrim <> 'N/A'
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY retailer, name, pack, snapshot_date
                               ORDER BY started_at DESC, run_id DESC) AS rn
  FROM per_run
)
SELECT retailer, name, pack, snapshot_date, count(*) AS runs, min(run_price) AS min_price,
       max(run_price) AS max_price, max(run_price) FILTER (WHERE rn = 1) AS kept_price
FROM ranked GROUP BY ALL
HAVING count(*) >= 2 AND min(run_price) <> max(run_price)
