SELECT run_id, category, page, position, weight, nullif(regexp_extract(weight, '[a-zA-Z]+\b', 0), '') AS unit
FROM listing_rows
