WITH t AS (
  SELECT l.*, regexp_replace(l.price, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS pt,
         regexp_replace(regexp_replace(l.weight, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '\s*\([^()]*\)$', '') AS wt
  FROM listing_rows l
), u AS (
  SELECT *,
    CASE WHEN regexp_matches(pt, '^£([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)$')
           THEN CAST(replace(regexp_extract(pt, '^£([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)$', 1), ',', '') AS DOUBLE)
         WHEN regexp_matches(pt, '^([0-9]+)p$')
           THEN CAST(regexp_extract(pt, '^([0-9]+)p$', 1) AS DOUBLE) / 100.0 END AS price_gbp,
    coalesce(TRY_CAST(nullif(regexp_extract(wt, '(?i)^(?:([0-9]+)\s*x\s*)?([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)\s*(kg|g|ml|cl|l)$', 1), '') AS DOUBLE), 1.0) AS mult,
    TRY_CAST(replace(regexp_extract(wt, '(?i)^(?:([0-9]+)\s*x\s*)?([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)\s*(kg|g|ml|cl|l)$', 2), ',', '') AS DOUBLE) AS size,
    lower(regexp_extract(wt, '(?i)^(?:([0-9]+)\s*x\s*)?([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)\s*(kg|g|ml|cl|l)$', 3)) AS unit_txt,
    regexp_matches(wt, '(?i)^(?:([0-9]+)\s*x\s*)?([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)\s*(kg|g|ml|cl|l)$') AS metric
  FROM t
), q AS (
  SELECT *,
    CASE WHEN metric THEN mult * size * CASE unit_txt WHEN 'g' THEN 0.001 WHEN 'kg' THEN 1.0
                                        WHEN 'ml' THEN 0.001 WHEN 'cl' THEN 0.01 ELSE 1.0 END
         WHEN lower(wt) = 'each' THEN 1.0 END AS base_qty,
    CASE WHEN metric THEN CASE WHEN unit_txt IN ('g', 'kg') THEN 'kg' ELSE 'l' END
         WHEN lower(wt) = 'each' THEN 'each' END AS base_unit
  FROM u
), n AS (
  SELECT *, CASE WHEN base_qty <> 0 THEN price_gbp / base_qty END AS unit_price FROM q
),
r AS (
  SELECT s.retailer, s.snapshot_date, n.category, n.base_unit, n.unit_price,
         trim(regexp_replace(n.product_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS name, coalesce(trim(regexp_replace(n.weight, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '') AS pack
  FROM n JOIN scrape_runs s USING (run_id)
  WHERE n.unit_price IS NOT NULL AND n.product_name IS NOT NULL
    AND regexp_replace(n.product_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') <> 'N/A'
), b AS (
  SELECT retailer, category, snapshot_date, base_unit, name, pack, min(unit_price) AS unit_price
  FROM r GROUP BY ALL
)
SELECT retailer, category, snapshot_date, base_unit, rank_no::INTEGER AS rank_no, name, pack,
       unit_price
FROM (SELECT *, row_number() OVER (PARTITION BY retailer, category, snapshot_date, base_unit
                                   ORDER BY unit_price, name, pack) AS rank_no FROM b)
WHERE rank_no <= 5
