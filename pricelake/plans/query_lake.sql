WITH c AS (@clean_products@)
SELECT s.retailer, s.snapshot_date, c.run_id, c.category, c.page, c.position, c.product_name,
       c.price, c.weight, c.unit, c.price_per_unit, c.loaded_at
FROM c JOIN scrape_runs s USING (run_id)
WHERE s.retailer = 'aldi' AND s.snapshot_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
