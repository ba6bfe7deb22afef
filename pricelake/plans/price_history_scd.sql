WITH daily AS (@daily_prices@),
m AS (SELECT *, CASE WHEN lag(price) OVER w IS NULL OR lag(price) OVER w <> price THEN 1 ELSE 0 END
                 AS starts
      FROM daily WINDOW w AS (PARTITION BY retailer, name, pack ORDER BY snapshot_date)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY retailer, name, pack ORDER BY snapshot_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
      FROM m),
i AS (SELECT retailer, name, pack, run_no, min(snapshot_date) AS valid_from,
             max(snapshot_date) AS last_seen, min(price) AS price
      FROM r GROUP BY ALL)
SELECT retailer, name, pack, valid_from, price, last_seen,
       lead(valid_from) OVER (PARTITION BY retailer, name, pack ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY retailer, name, pack ORDER BY valid_from) IS NULL
         AS is_current
FROM i
