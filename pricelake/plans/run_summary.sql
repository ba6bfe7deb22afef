WITH per_cat AS (SELECT run_id, category, count(*) AS n FROM listing_rows GROUP BY ALL),
req AS (SELECT DISTINCT run_id, unnest(categories) AS category FROM scrape_runs)
SELECT s.run_id, s.retailer, s.snapshot_date,
       coalesce((SELECT sum(n) FROM per_cat p WHERE p.run_id = s.run_id), 0)::BIGINT AS products,
       len(s.categories)::INTEGER AS categories_requested,
       (SELECT count(*) FROM req q WHERE q.run_id = s.run_id AND NOT EXISTS
          (SELECT 1 FROM per_cat p WHERE p.run_id = q.run_id AND p.category = q.category))::INTEGER
         AS categories_empty
FROM scrape_runs s
