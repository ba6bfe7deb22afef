WITH daily AS (@daily_prices@),
basket AS (
  SELECT DISTINCT
    lower(trim(regexp_replace(product_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS name_key,
    lower(coalesce(trim(regexp_replace(pack, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '')) AS pack_key
  FROM staples_basket),
priced AS (
  SELECT d.retailer, d.snapshot_date, b.name_key, b.pack_key, min(d.price) AS price
  FROM daily d JOIN basket b ON lower(d.name) = b.name_key AND lower(d.pack) = b.pack_key
  GROUP BY ALL)
SELECT retailer, snapshot_date, count(*)::INTEGER AS items, sum(price) AS cost
FROM priced GROUP BY ALL
HAVING count(*) = (SELECT count(*) FROM basket)
