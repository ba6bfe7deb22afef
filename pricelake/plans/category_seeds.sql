SELECT DISTINCT retailer, category FROM tracked_categories WHERE enabled
