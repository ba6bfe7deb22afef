WITH RECURSIVE daily AS (@daily_prices@),
brands AS (SELECT DISTINCT brand FROM brand_list WHERE brand IS NOT NULL AND brand <> ''),
pat AS (SELECT coalesce(string_agg(regexp_replace(brand, '([\\^$.|?*+()\[\]{}\-&~#])', '\\\1', 'g'),
                                   '|' ORDER BY length(brand) DESC, brand), '') AS pattern
        FROM brands),
nodes AS (SELECT DISTINCT retailer, name, pack FROM daily),
keyed AS (
  SELECT n.retailer, n.name, n.pack, (n.retailer, n.name, n.pack) AS node,
         lower(trim(regexp_replace(regexp_replace(CASE WHEN regexp_matches(n.name, '^[0-9]') THEN NULL ELSE regexp_extract(n.name, '^[^0-9]*', 0) END, pat.pattern, '', 'g'), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS ck,
         lower(regexp_replace(n.pack, '[\t-\r\x{85}\p{Z}]+', '', 'g')) AS pk
  FROM nodes n, pat
),
groups AS (
  SELECT node, 'n' || chr(1) || retailer || chr(1) || name AS grp FROM keyed
  UNION ALL
  SELECT node, 'c' || chr(1) || ck || chr(1) || pk FROM keyed WHERE ck <> '' AND pk <> ''
),
links AS (SELECT DISTINCT a.node AS a, b.node AS b FROM groups a JOIN groups b USING (grp)),
reach(node, label) AS (
  SELECT node, node FROM keyed
  UNION
  SELECT l.b, r.label FROM reach r JOIN links l ON l.a = r.node
),
roots AS (SELECT node, min(label) AS root FROM reach GROUP BY node),
sizes AS (SELECT root, count(*) AS size FROM roots GROUP BY root)
SELECT k.retailer, k.name, k.pack, r.root[1] AS root_retailer, r.root[2] AS root_name,
       r.root[3] AS root_pack, s.size
FROM keyed k JOIN roots r ON r.node = k.node JOIN sizes s ON s.root = r.root
