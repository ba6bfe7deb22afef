SELECT date_trunc('day', timezone('UTC', loaded_at)) AS window_start, category,
       count(*) AS row_count
FROM listing_rows GROUP BY ALL
