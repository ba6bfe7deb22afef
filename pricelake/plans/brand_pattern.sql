WITH brands AS (SELECT DISTINCT brand FROM brand_list WHERE brand IS NOT NULL AND brand <> ''),
pat AS (SELECT coalesce(string_agg(regexp_replace(brand, '([\\^$.|?*+()\[\]{}\-&~#])', '\\\1', 'g'),
                                   '|' ORDER BY length(brand) DESC, brand), '') AS pattern,
               count(*)::INTEGER AS brands
        FROM brands)
SELECT pattern, brands FROM pat
