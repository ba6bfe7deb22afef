SELECT run_id, category, page, position, product_name,
       trim(regexp_replace(product_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS normalized
FROM listing_rows
