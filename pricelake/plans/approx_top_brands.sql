WITH brands AS (SELECT DISTINCT brand FROM brand_list WHERE brand IS NOT NULL AND brand <> ''),
pat AS (SELECT coalesce(string_agg(regexp_replace(brand, '([\\^$.|?*+()\[\]{}\-&~#])', '\\\1', 'g'),
                                   '|' ORDER BY length(brand) DESC, brand), '') AS pattern,
               count(*)::INTEGER AS brands
        FROM brands),
m AS (
  SELECT s.retailer, s.snapshot_date, l.category,
         CASE WHEN pat.pattern = '' THEN NULL
              ELSE nullif(regexp_extract(CASE WHEN regexp_matches(l.product_name, '^[0-9]') THEN NULL ELSE regexp_extract(l.product_name, '^[^0-9]*', 0) END, pat.pattern, 0), '') END AS brand
  FROM listing_rows l JOIN scrape_runs s USING (run_id), pat
),
c AS (SELECT retailer, brand, count(*) AS listings FROM m WHERE brand IS NOT NULL GROUP BY ALL)
SELECT retailer, brand, listings
FROM (SELECT *, row_number() OVER (PARTITION BY retailer ORDER BY listings DESC, brand) AS rn
      FROM c)
WHERE rn <= 10
