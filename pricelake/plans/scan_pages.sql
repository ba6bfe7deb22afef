SELECT page_id, retailer, category, page, url, snapshot_date, fetched_at, html
FROM page_snapshots
