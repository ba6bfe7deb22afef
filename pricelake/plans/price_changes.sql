WITH daily AS (@daily_prices@), changes AS (
  SELECT retailer, name, pack, snapshot_date, category, prev_date, prev_price, price,
         (price - prev_price) / prev_price * 100.0 AS change_pct
  FROM (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
        FROM daily WINDOW w AS (PARTITION BY retailer, name, pack ORDER BY snapshot_date))
  WHERE prev_price IS NOT NULL AND price <> prev_price
)
SELECT retailer, name, pack, snapshot_date, prev_date, prev_price, price, change_pct
FROM changes
