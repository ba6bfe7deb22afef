SELECT run_id, category, page, position, price, replace(price, '£', '') AS stripped FROM listing_rows
