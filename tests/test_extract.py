"""Extraction from captured pages: latest capture, page count, pages 1..n."""

import datetime as dt

import pytest

from pricelake.operators import captures, extract
from tests.test_html import OCADO_PAGE, TESCO_PAGE

SCHEMA = ("page_id long, retailer string, category string, page int, url string, "
          "snapshot_date date, fetched_at timestamp, html string")
DAY = dt.date(2025, 1, 31)


def _at(hour):
    return dt.datetime(2025, 1, 31, hour)


def _aldi_page(pager, names):
    tiles = "".join(f'<a class="p text-default-font" title="{n}">x</a>'
                    f'<div class="text-gray-small">1kg</div><span class="h4">£1.00</span>'
                    for n in names)
    return f'<span class="d-flex-inline pt-2">{pager}</span>{tiles}'


@pytest.fixture(scope="module")
def pages(spark):
    # Captures made up for the tests: recaptures, failed and odd pages.
    rows = [
        # page 1 captured twice; the later capture says "of 2"
        (1, "aldi", "frozen", 1, "u", DAY, _at(6), _aldi_page("of 5", ["Old"])),
        (2, "aldi", "frozen", 1, "u", DAY, _at(7), _aldi_page("of 2", ["A", "B"])),
        (3, "aldi", "frozen", 2, "u", DAY, _at(7), _aldi_page("", ["C"])),
        (4, "aldi", "frozen", 3, "u", DAY, _at(7), _aldi_page("", ["Beyond"])),
        # a failed page and a page whose only link lacks a title
        (5, "aldi", "bakery", 1, "u", DAY, _at(7), None),
        (6, "aldi", "chilled", 1, "u", DAY, _at(7), '<a class="p text-default-font">x</a>'),
        # of 0: no pages at all
        (7, "aldi", "zero", 1, "u", DAY, _at(7), _aldi_page("of 0", ["Z"])),
        (8, "tesco", "bread", 1, "u", DAY, _at(7), TESCO_PAGE),
        (9, "ocado", "fresh-1", 1, "u", DAY, _at(7), OCADO_PAGE),
        (10, "ocado", "fresh-1", 2, "u", DAY, _at(7), OCADO_PAGE),
        # same fetch time: the larger page_id wins
        (11, "aldi", "tie", 1, "u", DAY, _at(7), _aldi_page("of 1", ["Small id"])),
        (12, "aldi", "tie", 1, "u", DAY, _at(7), _aldi_page("of 1", ["Large id"])),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _products(pages):
    return {(r.category, r.page, r.position): (r.product_name, r.price, r.weight)
            for r in extract.extract_products(pages).collect()}


def test_latest_capture_and_page_range(pages):
    got = _products(pages)
    assert got[("frozen", 1, 1)] == ("A", "£1.00", "1kg")
    assert got[("frozen", 2, 1)][0] == "C"
    assert ("frozen", 3, 1) not in got
    assert not any(k[0] in ("bakery", "chilled", "zero") for k in got)
    assert got[("tie", 1, 1)][0] == "Large id"


def test_tesco_pages_use_last_pager_text_and_null_weight(pages):
    got = _products(pages)
    assert got[("bread", 1, 1)] == ("Rye Loaf 800g", "£1.40", None)
    assert got[("bread", 1, 3)] == ("N/A", "Out of Stock", None)


def test_ocado_reads_one_page_only(pages):
    got = _products(pages)
    assert got[("fresh-1", 1, 2)] == ("N/A", "N/A", "N/A")
    assert ("fresh-1", 2, 1) not in got


def test_page_counts(pages):
    counts = {r.page_id: r.page_count for r in
              captures.page_counts(extract.parse_pages(pages)).collect()}
    assert counts[1] == 5 and counts[2] == 2 and counts[5] == 1 and counts[7] == 0
    assert counts[8] == 12 and counts[9] == 3


def test_failed_pages_reasons(pages):
    counted = extract.with_latest_and_count(extract.parse_pages(pages))
    reasons = {r.page_id: r.reason for r in captures.failed_pages(counted).collect()}
    assert reasons == {4: "beyond_last_page", 5: "no_html", 6: "no_title",
                       7: "beyond_last_page", 10: "beyond_last_page"}


def test_latest_captures_keep_whole_rows(pages):
    kept = {r.page_id for r in extract.latest_captures(pages).collect()}
    assert 1 not in kept and 2 in kept and 11 not in kept and 12 in kept


def test_manifest_urls(pages):
    counted = extract.with_latest_and_count(extract.parse_pages(pages))
    urls = {(r.category, r.page): r.url for r in captures.crawl_manifest(counted).collect()}
    assert urls[("frozen", 2)] == "https://groceries.aldi.co.uk/en-GB/frozen?&page=2"
    assert ("frozen", 3) not in urls and ("zero", 1) not in urls
    assert urls[("fresh-1", 1)].endswith("/fresh-1?display=2400")
