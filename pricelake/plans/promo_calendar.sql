WITH dips AS (@promo_dips@),
w AS (
  SELECT retailer, name, pack, 1 - dip_price / before_price AS depth,
         unnest(generate_series(date_trunc('week', start_date)::TIMESTAMP,
                                date_trunc('week', end_date - 1)::TIMESTAMP,
                                INTERVAL 7 DAY))::DATE AS week_start
  FROM dips
)
SELECT retailer, week_start, count(DISTINCT (name, pack)) AS products, count(*) AS dips,
       avg(depth) AS mean_depth
FROM w GROUP BY ALL
