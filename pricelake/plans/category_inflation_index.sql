WITH daily AS (@daily_prices@),
monthly AS (SELECT retailer, name, pack, category, date_trunc('month', snapshot_date)::DATE AS month,
                   avg(price) AS mprice FROM daily GROUP BY ALL),
l AS (SELECT *, lag(month) OVER w AS pm, lag(mprice) OVER w AS pp FROM monthly
      WINDOW w AS (PARTITION BY retailer, name, pack, category ORDER BY month)),
links AS (SELECT retailer, category, month, avg(ln(mprice / pp)) AS ll, count(*) AS matched
          FROM l WHERE pm = (month - INTERVAL 1 MONTH)::DATE GROUP BY ALL),
span AS (SELECT retailer, category, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month
         FROM (SELECT retailer, category, min(month)::TIMESTAMP AS lo, max(month)::TIMESTAMP AS hi
               FROM monthly GROUP BY retailer, category))
SELECT s.retailer, s.category, s.month,
       100.0 * exp(sum(coalesce(ll, 0.0)) OVER (PARTITION BY s.retailer, s.category ORDER BY s.month
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price_index,
       coalesce(matched, 0)::BIGINT AS matched
FROM span s LEFT JOIN links USING (retailer, category, month)
