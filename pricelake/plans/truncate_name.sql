SELECT run_id, category, page, position, product_name,
       CASE WHEN regexp_matches(product_name, '^[0-9]') THEN NULL
            ELSE regexp_extract(product_name, '^[^0-9]*', 0) END AS truncated
FROM listing_rows
