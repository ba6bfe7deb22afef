WITH daily AS (@daily_prices@),
keyed AS (SELECT retailer, snapshot_date, lower(name) AS name_key, lower(pack) AS pack_key, price
          FROM daily),
basket AS (SELECT name_key, pack_key FROM keyed GROUP BY ALL
           HAVING count(DISTINCT retailer) > 1
           ORDER BY count(*) DESC, name_key, pack_key LIMIT 5),
priced AS (SELECT k.retailer, k.snapshot_date, k.name_key, k.pack_key, min(k.price) AS price
           FROM keyed k JOIN basket b USING (name_key, pack_key) GROUP BY ALL)
SELECT retailer, snapshot_date, count(*)::INTEGER AS items, sum(price) AS cost
FROM priced GROUP BY ALL
HAVING count(*) = (SELECT count(*) FROM basket)
