WITH daily AS (@daily_prices@)
SELECT retailer, name, pack, date_trunc('week', snapshot_date)::DATE AS week_start,
       min(price) AS min_price, max(price) AS max_price,
       arg_max(price, snapshot_date) AS last_price, count(*) AS days
FROM daily GROUP BY ALL
