WITH before AS (SELECT * FROM (@daily_prices@)),
after AS (
  WITH scrape_runs AS (SELECT * FROM main.scrape_runs
                       WHERE finished_at IS NOT NULL AND launched_by <> 'manual')
  SELECT * FROM (@daily_prices@))
SELECT retailer, name, pack, snapshot_date, b.price AS old_price, a.price AS new_price,
       b.category AS old_category, a.category AS new_category
FROM before b FULL JOIN after a USING (retailer, name, pack, snapshot_date)
WHERE b.price IS DISTINCT FROM a.price OR b.category IS DISTINCT FROM a.category
