"""Loose HTML page files read back as page captures and extracted."""

import datetime as dt
import os

from pricelake.operators import extract
from pricelake.sources.page_files import read_page_files
from tests.test_html import ALDI_PAGE, TESCO_PAGE


def test_page_files_round_trip(spark, scratch):
    layout = {("aldi", "frozen", "2025-01-31", 1): ALDI_PAGE,
              ("tesco", "bread", "2025-01-31", 1): TESCO_PAGE}
    for (retailer, category, day, page), html in layout.items():
        folder = os.path.join(scratch, retailer, category, day)
        os.makedirs(folder)
        with open(os.path.join(folder, f"page-{page}.html"), "w", encoding="utf-8") as fh:
            fh.write(html)
    with open(os.path.join(scratch, "notes.html"), "w", encoding="utf-8") as fh:
        fh.write("<p>not a listing</p>")
    pages = read_page_files(spark, scratch)
    rows = {(r.retailer, r.category, r.page): r for r in pages.collect()}
    assert rows[("aldi", "frozen", 1)].html == ALDI_PAGE
    assert rows[("aldi", "frozen", 1)].snapshot_date == dt.date(2025, 1, 31)
    assert rows[("tesco", "bread", 1)].url.endswith("/shop/bread/all?page=1")
    assert (None, None, None) in rows
    products = extract.extract_products(pages.where("retailer IS NOT NULL")).collect()
    assert {(p.retailer, p.product_name) for p in products} >= {
        ("aldi", "Fish & Chips"), ("tesco", "Rye Loaf 800g")}
