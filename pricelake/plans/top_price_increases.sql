WITH daily AS (@daily_prices@),
span AS (SELECT retailer, name, pack, count(*) AS n, min(snapshot_date) AS first_date,
                max(snapshot_date) AS last_date, arg_min(price, snapshot_date) AS first_price,
                arg_max(price, snapshot_date) AS last_price
         FROM daily GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT *, (last_price - first_price) / first_price * 100.0 AS rise_pct FROM span)
SELECT retailer, rank_no::INTEGER AS rank_no, name, pack, first_date, last_date, first_price,
       last_price, rise_pct
FROM (SELECT *, row_number() OVER (PARTITION BY retailer ORDER BY rise_pct DESC, name, pack)
             AS rank_no FROM r)
WHERE rank_no <= 20
