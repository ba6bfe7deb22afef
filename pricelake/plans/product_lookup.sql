-- The lake's rows whose product name, without letter case, is that of a staple.
WITH lake AS (
  SELECT s.retailer, s.snapshot_date, c.* FROM (@clean_products@) c JOIN scrape_runs s USING (run_id)),
names AS (
  SELECT DISTINCT lower(trim(regexp_replace(regexp_replace(
    CASE WHEN NOT regexp_matches(product_name, '^[0-9]') THEN regexp_extract(product_name, '^[^0-9]*') END,
    p.pattern, '', 'g'), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS key
  FROM staples_basket, (@brand_pattern@) p)
SELECT retailer, snapshot_date, run_id, category, page, position, product_name, price, weight, unit,
       price_per_unit, loaded_at
FROM lake WHERE lower(product_name) IN (SELECT key FROM names WHERE key <> '')
