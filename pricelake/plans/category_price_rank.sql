WITH daily AS (@daily_prices@),
r AS (SELECT *, percent_rank() OVER (PARTITION BY retailer, category, snapshot_date
                                     ORDER BY price) AS pct_rank FROM daily)
SELECT retailer, category, snapshot_date, name, pack, price, pct_rank,
       CASE WHEN pct_rank < 1.0 / 3 THEN 'low' WHEN pct_rank < 2.0 / 3 THEN 'mid'
            ELSE 'high' END AS tier
FROM r
