WITH u AS (
  SELECT *, CASE retailer
      WHEN 'aldi' THEN 'https://groceries.aldi.co.uk/en-GB/' || category || '?&page=' || page
      WHEN 'tesco' THEN 'https://www.tesco.com/groceries/en-GB/shop/' || category || '/all?page=' || page
      WHEN 'ocado' THEN 'https://www.ocado.com/browse/m-s-at-ocado-294578/' || category || '?display=2400'
    END AS listing_url
  FROM page_snapshots
)
SELECT page_id, retailer, category, page, url, listing_url, url = listing_url AS same_url FROM u
