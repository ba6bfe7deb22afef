WITH daily AS (@daily_prices@), changes AS (
  SELECT retailer, name, pack, snapshot_date, category, prev_date, prev_price, price,
         (price - prev_price) / prev_price * 100.0 AS change_pct
  FROM (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
        FROM daily WINDOW w AS (PARTITION BY retailer, name, pack ORDER BY snapshot_date))
  WHERE prev_price IS NOT NULL AND price <> prev_price
),
n AS (SELECT retailer, name, pack, count(*) AS changes FROM changes GROUP BY ALL)
SELECT d.retailer, d.name, d.pack, count(*) AS days, coalesce(max(n.changes), 0) AS changes,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       coalesce(stddev_pop(price) / avg(price), 0.0) AS cv
FROM daily d LEFT JOIN n USING (retailer, name, pack)
GROUP BY d.retailer, d.name, d.pack
