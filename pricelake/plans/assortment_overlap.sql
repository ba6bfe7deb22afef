WITH daily AS (@daily_prices@),
k AS (SELECT DISTINCT date_trunc('month', snapshot_date)::DATE AS month, retailer,
             lower(name) AS k1, lower(pack) AS k2 FROM daily),
sizes AS (SELECT month, retailer, count(*) AS products FROM k GROUP BY ALL),
common AS (SELECT a.month, a.retailer AS retailer_1, b.retailer AS retailer_2, count(*) AS common
           FROM k a JOIN k b ON a.month = b.month AND a.k1 = b.k1 AND a.k2 = b.k2
                             AND a.retailer < b.retailer
           GROUP BY ALL)
SELECT s1.month, s1.retailer AS retailer_1, s2.retailer AS retailer_2,
       s1.products AS products_1, s2.products AS products_2,
       coalesce(c.common, 0) AS common,
       coalesce(c.common, 0) / (s1.products + s2.products - coalesce(c.common, 0)) AS jaccard
FROM sizes s1 JOIN sizes s2 ON s1.month = s2.month AND s1.retailer < s2.retailer
LEFT JOIN common c ON c.month = s1.month AND c.retailer_1 = s1.retailer
                  AND c.retailer_2 = s2.retailer
