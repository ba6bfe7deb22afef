WITH daily AS (@daily_prices@),
dates AS (SELECT DISTINCT retailer, snapshot_date FROM daily),
span AS (SELECT retailer, name, pack, min(snapshot_date) AS lo, max(snapshot_date) AS hi
         FROM daily GROUP BY ALL),
grid AS (SELECT s.retailer, s.name, s.pack, d.snapshot_date FROM span s
         JOIN dates d ON d.retailer = s.retailer AND d.snapshot_date BETWEEN s.lo AND s.hi),
g AS (SELECT g.*, d.price AS seen FROM grid g LEFT JOIN daily d
      USING (retailer, name, pack, snapshot_date))
SELECT retailer, name, pack, snapshot_date,
       last_value(seen IGNORE NULLS) OVER (PARTITION BY retailer, name, pack ORDER BY snapshot_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
       seen IS NULL AS filled
FROM g
