WITH r AS (
  SELECT l.*, trim(regexp_replace(l.product_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS name,
         coalesce(trim(regexp_replace(l.weight, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '') AS pack, regexp_replace(l.product_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS ntrim
  FROM listing_rows l
)
SELECT run_id, category, name, pack, count(*) AS copies,
       count(DISTINCT (page, position)) FILTER (WHERE page IS NOT NULL AND position IS NOT NULL)
         AS places,
       count(*) - count(DISTINCT (run_id, category, page, position, product_name, price, weight,
                                  loaded_at)) AS exact_copies
FROM r WHERE ntrim IS NOT NULL AND ntrim <> '' AND ntrim <> 'N/A'
GROUP BY ALL HAVING count(*) > 1
