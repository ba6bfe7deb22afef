WITH daily AS (@daily_prices@)
SELECT retailer, category, snapshot_date, count(*) AS products, min(price) AS min_price,
       median(price) AS median_price, avg(price) AS mean_price, max(price) AS max_price
FROM daily GROUP BY ALL
