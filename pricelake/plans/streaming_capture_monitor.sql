SELECT retailer, snapshot_date, count(*) AS captures,
       count(DISTINCT (category, page)) AS pages,
       count(*) FILTER (WHERE html IS NULL OR html = '') AS failed,
       count(*) FILTER (WHERE CAST(timezone('UTC', fetched_at) AS DATE) > snapshot_date) AS late,
       max(fetched_at) AS last_fetched
FROM page_snapshots GROUP BY ALL
