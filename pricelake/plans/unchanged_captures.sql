SELECT page_id, prev_page_id, retailer, category, page, snapshot_date
FROM (SELECT *, lag(page_id) OVER w AS prev_page_id, lag(html) OVER w AS prev_html
      FROM page_snapshots
      WINDOW w AS (PARTITION BY retailer, category, page ORDER BY fetched_at, page_id))
WHERE html IS NOT NULL AND html <> '' AND html = prev_html
