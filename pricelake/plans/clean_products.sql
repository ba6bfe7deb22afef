WITH brands AS (SELECT DISTINCT brand FROM brand_list WHERE brand IS NOT NULL AND brand <> ''),
pat AS (SELECT coalesce(string_agg(regexp_replace(brand, '([\\^$.|?*+()\[\]{}\-&~#])', '\\\1', 'g'),
                                   '|' ORDER BY length(brand) DESC, brand), '') AS pattern,
               count(*)::INTEGER AS brands
        FROM brands),
c AS (
  SELECT l.run_id, l.category, l.page, l.position, l.loaded_at,
         trim(regexp_replace(regexp_replace(CASE WHEN regexp_matches(l.product_name, '^[0-9]') THEN NULL ELSE regexp_extract(l.product_name, '^[^0-9]*', 0) END, pat.pattern, '', 'g'), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS product_name,
         replace(regexp_replace(l.price, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '£', '') AS ptxt,
         nullif(regexp_extract(l.weight, '[a-zA-Z]+\b', 0), '') AS unit,
         CAST(nullif(regexp_extract(l.weight, '[0-9]+', 0), '') AS DOUBLE) AS weight
  FROM listing_rows l, pat
), p AS (
  SELECT *, CASE WHEN regexp_full_match(ptxt, '[0-9]+(\.[0-9]+)?') THEN CAST(ptxt AS DOUBLE) END
              AS price FROM c
)
SELECT run_id, category, page, position, product_name, price, weight, unit,
       CASE WHEN weight <> 0 THEN price / weight END AS price_per_unit, loaded_at
FROM p
