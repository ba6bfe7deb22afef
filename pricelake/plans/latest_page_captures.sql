SELECT page_id, retailer, category, page, url, snapshot_date, fetched_at, html
FROM (SELECT *, row_number() OVER (PARTITION BY retailer, category, snapshot_date, page
                                   ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM page_snapshots)
WHERE rn = 1
