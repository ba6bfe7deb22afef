WITH p AS (
  SELECT run_id, lower(file_format) AS fmt, folder,
         file_prefix || '_' || strftime(snapshot_date, '%Y%m%d') || '.' || lower(file_format) AS name
  FROM scrape_runs
)
SELECT run_id,
       CASE WHEN fmt NOT IN ('csv', 'parquet') THEN NULL
            WHEN folder IS NULL OR folder = '' THEN name
            ELSE regexp_replace(folder, '^/+|/+$', '', 'g') || '/' || name END AS path,
       CASE WHEN fmt NOT IN ('csv', 'parquet') THEN 'unsupported format' END AS error
FROM p
