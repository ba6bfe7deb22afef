WITH daily AS (@daily_prices@),
f AS (
  SELECT *,
         row_number() OVER w AS i,
         count(*) OVER (PARTITION BY retailer, name, pack) AS n,
         lag(price, 1) OVER w AS l1, lag(price, 2) OVER w AS l2, lag(price, 3) OVER w AS l3
  FROM daily WINDOW w AS (PARTITION BY retailer, name, pack ORDER BY snapshot_date)
), c AS (
  SELECT *, list_sort(list_filter([l1, l2, l3], lambda x: x IS NOT NULL)) AS r FROM f WHERE n >= 4
), m AS (
  SELECT *,
         l1 AS f_last,
         CASE len(r) WHEN 3 THEN r[2] WHEN 2 THEN (r[1] + r[2]) / 2 WHEN 1 THEN r[1] END AS f_median3,
         CASE len(r) WHEN 3 THEN ((0.0 + r[1]) + r[2]) + r[3] WHEN 2 THEN (0.0 + r[1]) + r[2]
                     WHEN 1 THEN 0.0 + r[1] END / nullif(len(r), 0) AS f_mean3,
         CASE WHEN l1 <= 0.85 * l2 THEN l2 ELSE l1 END AS f_undip
  FROM c
), errors AS (
  SELECT retailer, method, avg(abs(value - price) / price) AS mape
  FROM (SELECT retailer, price, unnest(['f_last', 'f_median3', 'f_mean3', 'f_undip']) AS method,
               unnest([f_last, f_median3, f_mean3, f_undip]) AS value
        FROM m WHERE i = n - 1)
  GROUP BY ALL
), best AS (
  SELECT retailer, method FROM (
    SELECT *, row_number() OVER (PARTITION BY retailer ORDER BY mape ASC NULLS LAST, method) AS rn
    FROM errors)
  WHERE rn = 1
)
SELECT m.retailer, m.name, m.pack, m.snapshot_date AS target_date,
       coalesce(CASE b.method WHEN 'f_median3' THEN m.f_median3 WHEN 'f_mean3' THEN m.f_mean3
                              WHEN 'f_undip' THEN m.f_undip END, m.f_last) AS forecast
FROM m LEFT JOIN best b USING (retailer)
WHERE m.i = m.n
