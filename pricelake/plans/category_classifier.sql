WITH lab AS (
  SELECT s.retailer, s.snapshot_date, l.category, l.product_name
  FROM listing_rows l JOIN scrape_runs s USING (run_id)
  WHERE l.product_name IS NOT NULL AND regexp_replace(l.product_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('', 'N/A')
    AND l.category IS NOT NULL
), keyed AS (
  SELECT *, product_name AS k0, lower(trim(regexp_replace(product_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS k1,
         trim(regexp_replace(regexp_replace(lower(trim(regexp_replace(product_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))), '\S*\d\S*', ' ', 'g'),
                             '\s+', ' ', 'g')) AS k2,
         snapshot_date < DATE '2025-07-01' AS train
  FROM lab
), b0 AS (
  SELECT retailer, k0, category AS p0 FROM (
    SELECT retailer, k0, category, row_number() OVER (PARTITION BY retailer, k0
                                                         ORDER BY count(*) DESC, category) AS rn
    FROM keyed WHERE train GROUP BY retailer, k0, category)
  WHERE rn = 1), b1 AS (
  SELECT retailer, k1, category AS p1 FROM (
    SELECT retailer, k1, category, row_number() OVER (PARTITION BY retailer, k1
                                                         ORDER BY count(*) DESC, category) AS rn
    FROM keyed WHERE train GROUP BY retailer, k1, category)
  WHERE rn = 1), b2 AS (
  SELECT retailer, k2, category AS p2 FROM (
    SELECT retailer, k2, category, row_number() OVER (PARTITION BY retailer, k2
                                                         ORDER BY count(*) DESC, category) AS rn
    FROM keyed WHERE train GROUP BY retailer, k2, category)
  WHERE rn = 1),
majority AS (
  SELECT retailer, category AS pm FROM (
    SELECT retailer, category, row_number() OVER (PARTITION BY retailer
                                                  ORDER BY count(*) DESC, category) AS rn
    FROM keyed WHERE train GROUP BY retailer, category)
  WHERE rn = 1
), test AS (
  SELECT DISTINCT retailer, product_name, k0, k1, k2 FROM keyed WHERE NOT train
)
SELECT t.retailer, t.product_name, coalesce(b0.p0, b1.p1, b2.p2, m.pm) AS predicted_category
FROM test t
LEFT JOIN b0 ON b0.retailer = t.retailer AND b0.k0 = t.k0
LEFT JOIN b1 ON b1.retailer = t.retailer AND b1.k1 = t.k1
LEFT JOIN b2 ON b2.retailer = t.retailer AND b2.k2 = t.k2
LEFT JOIN majority m ON m.retailer = t.retailer
