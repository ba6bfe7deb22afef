SELECT retailer, date_trunc('month', snapshot_date)::DATE AS month, count(*) AS runs,
       count(*) FILTER (WHERE finished_at IS NULL) AS crashed,
       count(*) - count(DISTINCT snapshot_date) AS reruns,
       median((epoch_us(finished_at) - epoch_us(started_at)) / 60e6) AS median_minutes,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 60e6) AS max_minutes
FROM scrape_runs GROUP BY ALL
