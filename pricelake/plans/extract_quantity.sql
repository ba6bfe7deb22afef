SELECT run_id, category, page, position, weight,
       CAST(nullif(regexp_extract(weight, '[0-9]+', 0), '') AS DOUBLE) AS quantity
FROM listing_rows
