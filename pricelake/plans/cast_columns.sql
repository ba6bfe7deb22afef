WITH c AS (
  SELECT run_id, category, page, position, replace(regexp_replace(price, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '£', '') AS ptxt,
         CAST(nullif(regexp_extract(weight, '[0-9]+', 0), '') AS DOUBLE) AS weight
  FROM listing_rows
), p AS (
  SELECT *, CASE WHEN regexp_full_match(ptxt, '[0-9]+(\.[0-9]+)?') THEN CAST(ptxt AS DOUBLE) END
              AS price FROM c
)
SELECT run_id, category, page, position, price, weight FROM p
