WITH daily AS (@daily_prices@), changes AS (
  SELECT retailer, name, pack, snapshot_date, category, prev_date, prev_price, price,
         (price - prev_price) / prev_price * 100.0 AS change_pct
  FROM (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
        FROM daily WINDOW w AS (PARTITION BY retailer, name, pack ORDER BY snapshot_date))
  WHERE prev_price IS NOT NULL AND price <> prev_price
)
SELECT r.rule_id, c.retailer, c.name, c.pack, c.snapshot_date, c.category, c.change_pct
FROM changes c JOIN alert_rules r
  ON r.active AND (r.retailer IS NULL OR r.retailer = c.retailer)
 AND (r.category IS NULL OR r.category = c.category)
WHERE CASE r.direction
        WHEN 'up' THEN round(c.change_pct, 6) >= r.min_change_pct
        WHEN 'down' THEN round(c.change_pct, 6) <= -r.min_change_pct
        WHEN 'both' THEN abs(round(c.change_pct, 6)) >= r.min_change_pct
        ELSE false END
