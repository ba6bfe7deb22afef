WITH daily AS (@daily_prices@)
SELECT retailer, category, date_trunc('month', snapshot_date)::DATE AS month,
       count(*) AS observations, count(DISTINCT (name, pack)) AS products,
       median(price) AS median_price, avg(price) AS mean_price
FROM daily GROUP BY ALL
