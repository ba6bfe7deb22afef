WITH daily AS (@daily_prices@), keyed AS (SELECT snapshot_date, lower(name) AS name_key, lower(pack) AS pack_key, retailer,
                  min(price) AS price FROM daily GROUP BY ALL),
cmp AS (SELECT a.snapshot_date, a.name_key, a.pack_key, a.retailer AS retailer_1,
               b.retailer AS retailer_2, a.price AS price_1, b.price AS price_2,
               b.price / a.price AS ratio
        FROM keyed a JOIN keyed b USING (snapshot_date, name_key, pack_key)
        WHERE a.retailer < b.retailer)
SELECT * FROM cmp
