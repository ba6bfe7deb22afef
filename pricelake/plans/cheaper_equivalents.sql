-- The name rule and the brand pattern are those of clean_products.
-- Every listing row gets a number, which stands in for its run where unit prices are made.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM main.listing_rows),
unit_prices AS (
  WITH listing_rows AS (SELECT * EXCLUDE (row_no) REPLACE (row_no AS run_id) FROM numbered)
  SELECT * FROM (@unit_price_normalized@)
),
brands AS (@brand_pattern@),
offers AS (
  SELECT s.snapshot_date, s.retailer, trim(regexp_replace(l.product_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS name,
         coalesce(trim(regexp_replace(l.weight, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '') AS pack, u.base_unit,
         round(min(u.unit_price), 6) AS unit_price
  FROM unit_prices u JOIN numbered l ON l.row_no = u.run_id JOIN scrape_runs s ON s.run_id = l.run_id
  WHERE u.unit_price IS NOT NULL AND regexp_replace(l.product_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('', 'N/A')
  GROUP BY ALL
), kinds AS (
  SELECT o.*, lower(trim(regexp_replace(regexp_replace(regexp_extract(name, '^[^0-9]*', 0), b.pattern, '', 'g'),
                                        '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS kind
  FROM offers o, brands b WHERE unit_price > 0
), ranked AS (
  SELECT *, first_value(retailer) OVER w AS best_retailer, first_value(name) OVER w AS best_name,
         first_value(pack) OVER w AS best_pack, first_value(unit_price) OVER w AS best_unit_price
  FROM kinds WHERE kind <> ''
  WINDOW w AS (PARTITION BY snapshot_date, kind, base_unit ORDER BY unit_price, retailer, name, pack)
)
SELECT snapshot_date, retailer, name, pack, kind, base_unit, unit_price, best_retailer, best_name, best_pack,
       best_unit_price, (unit_price - best_unit_price) / unit_price * 100 AS saving_pct
FROM ranked WHERE unit_price > best_unit_price
