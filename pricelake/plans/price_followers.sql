WITH daily AS (@daily_prices@),
changes AS (@price_changes@),
moves AS (
  SELECT retailer, name, pack, snapshot_date, CASE WHEN price > prev_price THEN 'rise' ELSE 'cut' END AS direction
  FROM changes
), counted AS (
  SELECT m.retailer AS leader, d.retailer AS follower, m.direction, m.name, m.pack, m.snapshot_date,
         min(f.snapshot_date - m.snapshot_date) AS lag
  FROM moves m
  JOIN daily d ON lower(d.name) = lower(m.name) AND lower(d.pack) = lower(m.pack) AND d.retailer <> m.retailer
    AND d.snapshot_date - m.snapshot_date BETWEEN 1 AND 28
  LEFT JOIN moves f ON f.retailer = d.retailer AND f.name = d.name AND f.pack = d.pack
    AND f.snapshot_date = d.snapshot_date AND f.direction = m.direction
  GROUP BY ALL
)
SELECT leader, follower, direction, count(*) AS moves, count(lag) AS followed,
       count(lag) / count(*) AS share, median(lag) AS median_lag
FROM counted GROUP BY ALL
