WITH daily AS (@daily_prices@),
x AS (SELECT *, ln(price) AS x,
             count(*) OVER (PARTITION BY retailer, category, snapshot_date) AS n,
             median(ln(price)) OVER (PARTITION BY retailer, category, snapshot_date) AS m
      FROM daily),
d AS (SELECT *, abs(x - m) AS dev FROM x WHERE n >= 5),
s AS (SELECT *, median(dev) OVER (PARTITION BY retailer, category, snapshot_date) AS mad FROM d)
SELECT retailer, category, snapshot_date, name, pack, price, dev / mad AS score
FROM s WHERE mad > 0 AND dev / mad > 5
