WITH daily AS (@daily_prices@),
present AS (SELECT DISTINCT retailer, category, snapshot_date, name, pack FROM daily),
steps AS (SELECT retailer, category, snapshot_date,
                 lag(snapshot_date) OVER (PARTITION BY retailer, category ORDER BY snapshot_date)
                 AS prev_date
          FROM (SELECT DISTINCT retailer, category, snapshot_date FROM present)),
s AS (SELECT * FROM steps WHERE prev_date IS NOT NULL)
SELECT s.retailer, s.category, s.snapshot_date, s.prev_date, 'new' AS event, p.name, p.pack
FROM s JOIN present p USING (retailer, category, snapshot_date)
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.retailer = s.retailer
                  AND q.category = s.category AND q.snapshot_date = s.prev_date
                  AND q.name = p.name AND q.pack = p.pack)
UNION ALL
SELECT s.retailer, s.category, s.snapshot_date, s.prev_date, 'delisted', p.name, p.pack
FROM s JOIN present p ON p.retailer = s.retailer AND p.category = s.category
                      AND p.snapshot_date = s.prev_date
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.retailer = s.retailer
                  AND q.category = s.category AND q.snapshot_date = s.snapshot_date
                  AND q.name = p.name AND q.pack = p.pack)
