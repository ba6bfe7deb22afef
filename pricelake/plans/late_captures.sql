SELECT page_id, retailer, category, page, snapshot_date, fetched_at,
       (CAST(timezone('UTC', fetched_at) AS DATE) - snapshot_date)::INTEGER AS days_late
FROM page_snapshots
WHERE CAST(timezone('UTC', fetched_at) AS DATE) > snapshot_date
