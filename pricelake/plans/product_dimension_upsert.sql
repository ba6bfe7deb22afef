WITH daily AS (@daily_prices@)
SELECT retailer, name, pack, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date) AS days_listed, arg_max(price, snapshot_date) AS last_price,
       arg_max(category, snapshot_date) AS last_category
FROM daily GROUP BY ALL
