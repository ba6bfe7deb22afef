WITH daily AS (@daily_prices@),
b AS (SELECT retailer, category, snapshot_date,
             CASE WHEN price < 1 THEN '0-1' WHEN price < 2 THEN '1-2' WHEN price < 5 THEN '2-5'
                  WHEN price < 10 THEN '5-10' ELSE '10+' END AS band
      FROM daily),
c AS (SELECT retailer, category, snapshot_date, band, count(*) AS products FROM b GROUP BY ALL)
SELECT retailer, category, snapshot_date, band, products,
       products / sum(products) OVER (PARTITION BY retailer, category, snapshot_date) AS share
FROM c
