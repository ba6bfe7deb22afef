WITH daily AS (@daily_prices@), changes AS (
  SELECT retailer, name, pack, snapshot_date, category, prev_date, prev_price, price,
         (price - prev_price) / prev_price * 100.0 AS change_pct
  FROM (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
        FROM daily WINDOW w AS (PARTITION BY retailer, name, pack ORDER BY snapshot_date))
  WHERE prev_price IS NOT NULL AND price <> prev_price
),
p AS (SELECT retailer, date_trunc('month', snapshot_date)::DATE AS month,
             count(DISTINCT (name, pack)) AS products FROM daily GROUP BY ALL),
c AS (SELECT retailer, date_trunc('month', snapshot_date)::DATE AS month,
             count(DISTINCT (name, pack)) AS changed,
             count(DISTINCT (name, pack)) FILTER (WHERE change_pct > 0) AS rises,
             count(DISTINCT (name, pack)) FILTER (WHERE change_pct < 0) AS cuts
      FROM changes GROUP BY ALL)
SELECT p.retailer, p.month, p.products, coalesce(c.changed, 0) AS changed,
       coalesce(c.rises, 0) AS rises, coalesce(c.cuts, 0) AS cuts,
       coalesce(c.changed, 0) / p.products AS freq
FROM p LEFT JOIN c USING (retailer, month)
