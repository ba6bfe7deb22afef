WITH RECURSIVE daily AS (@daily_prices@),
o AS (
  SELECT retailer, name, pack, snapshot_date AS d, CAST(round(price * 100) AS BIGINT) AS p,
         row_number() OVER (PARTITION BY retailer, name, pack ORDER BY snapshot_date) AS i
  FROM daily
),
walk AS (
  SELECT retailer, name, pack, i, p AS prev_p, false AS is_open, false AS closed_now,
         NULL::DATE AS start_d, NULL::BIGINT AS before_p, NULL::BIGINT AS low_p, NULL::DATE AS end_d
  FROM o WHERE i = 1
  UNION ALL
  SELECT o.retailer, o.name, o.pack, o.i, o.p AS prev_p,
         CASE WHEN w.is_open THEN o.p < w.before_p ELSE o.p * 100 <= 85 * w.prev_p END,
         w.is_open AND o.p >= w.before_p,
         CASE WHEN w.is_open THEN w.start_d WHEN o.p * 100 <= 85 * w.prev_p THEN o.d END,
         CASE WHEN w.is_open THEN w.before_p WHEN o.p * 100 <= 85 * w.prev_p THEN w.prev_p END,
         CASE WHEN w.is_open AND o.p < w.before_p THEN least(w.low_p, o.p)
              WHEN w.is_open THEN w.low_p
              WHEN o.p * 100 <= 85 * w.prev_p THEN o.p END,
         CASE WHEN w.is_open AND o.p >= w.before_p THEN o.d END
  FROM walk w JOIN o ON o.retailer = w.retailer AND o.name = w.name AND o.pack = w.pack
                    AND o.i = w.i + 1
)
SELECT retailer, name, pack, start_d AS start_date, end_d AS end_date,
       before_p / 100.0 AS before_price, low_p / 100.0 AS dip_price,
       (end_d - start_d)::INTEGER AS days
FROM walk
WHERE closed_now AND end_d - start_d <= 28
