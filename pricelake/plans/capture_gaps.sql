WITH d AS (
  SELECT DISTINCT p.retailer, p.category, p.snapshot_date FROM page_snapshots p
  WHERE EXISTS (SELECT 1 FROM tracked_categories t WHERE t.enabled
                AND t.retailer = p.retailer AND t.category = p.category)
), l AS (
  SELECT *, lag(snapshot_date) OVER (PARTITION BY retailer, category ORDER BY snapshot_date)
            AS prev FROM d
)
SELECT retailer, category, prev + 1 AS gap_start, snapshot_date - 1 AS gap_end,
       (snapshot_date - prev - 1)::INTEGER AS days
FROM l WHERE snapshot_date - prev > 1
