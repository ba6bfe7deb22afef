"""Jobs over captured pages on small made-up pages with written-out results."""

import datetime as dt

import pytest

from pricelake import schemas
from pricelake.functions import brands
from pricelake.functions.layouts import PROFILES, ListingProfile
from pricelake.operators import captures, extract, parity
from pricelake.plans import pages, steps
from pricelake.sources import tables
from tests.test_html import ALDI_PAGE, OCADO_PAGE

DAY, NEXT = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def capture(page_id, retailer, category, page, html, day=DAY):
    return (page_id, retailer, category, page, "u", day, dt.datetime(2025, 1, 3, 0, page_id % 60), html)


def aldi(names, pager=""):
    tiles = "".join(f'<a class="p text-default-font" title="{n}">x</a><div class="text-gray-small">1kg</div>'
                    f'<span class="h4">£1.00</span>' for n in names)
    return f'<span class="d-flex-inline pt-2">{pager}</span>{tiles}'


# Captures made up for the tests.
ROWS = [
    capture(1, "aldi", "frozen", 1, ALDI_PAGE),
    capture(2, "aldi", "frozen", 2, aldi(["C"])),
    capture(3, "aldi", "frozen", 2, None),
    capture(4, "aldi", "frozen", 4, aldi(["Beyond"])),
    capture(5, "aldi", "frozen", 1, ALDI_PAGE.replace("Acme (7)", "Zest (1)"), NEXT),
    capture(6, "aldi", "untracked", 1, aldi(["U"])),
    capture(7, "ocado", "fresh", 1, OCADO_PAGE.replace("3 products", "75 products")),
    capture(8, "aldi", "late", 2, aldi(["Only page two"])),
    capture(9, "newmart", "bread", 1, "<b>Rye</b>"),
]
TRACKED = [("aldi", "frozen", True), ("aldi", "late", True), ("ocado", "fresh", True),
           ("aldi", "untracked", False)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(tables.table_path(folder, name))

    write("page_snapshots", ROWS)
    write("tracked_categories", [(*t, DAY) for t in TRACKED])
    write("brand_list", [("aldi", "Acme", "facet", DAY), ("aldi", "Old", "manual", DAY),
                         ("tesco", "Zest", "manual", DAY), ("aldi", None, "manual", DAY), ("aldi", "", "manual", DAY)])
    write("scrape_runs", [(1, "aldi", DAY, dt.datetime(2025, 1, 1), None, [], 1, "schedule", "p", None, "csv")])
    write("listing_rows", [(1, "frozen", 1, 1, " Lemon ", "£0.30", "900g", None),
                           (1, "frozen", 1, 1, "Fish & Chips", "250p", "400g", None),
                           (1, "frozen", 1, 2, "Gone", "£1", None, None),
                           (1, "frozen", 1, 3, "N/A", "£1", None, None), (9, "frozen", 1, 3, "No run", "£1", None, None)])
    return folder


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_page_coverage_expects_one_page_of_a_single_page_listing(spark, base):
    got = rows_of(pages.page_coverage(spark, base).where("snapshot_date = '2025-01-01'"), "category", "expected",
                  "captured", "missing", "failed", "beyond")
    assert [r for r in got if r[0] != "late"] == [
        ("bread", 1, 1, 0, 1, 0), ("fresh", 1, 1, 0, 0, 0), ("frozen", 3, 2, 1, 1, 1), ("untracked", 1, 1, 0, 0, 0)]
    assert got[3] == ("late", None, 1, None, 0, None)


def test_category_coverage(spark, base):
    got = rows_of(pages.category_coverage(spark, base).where("snapshot_date = '2025-01-01'"), "category", "extracted",
                  "advertised", "ratio")
    assert ("fresh", 2, 75, 2 / 75) in got and ("frozen", 2, None, None) in got


def test_untracked_categories_stay_out(spark, base):
    assert {r[0] for r in rows_of(pages.all_products(spark, base), "category")} == {"frozen", "fresh"}


def test_failed_pages_report_retailers_without_profile(spark, base):
    got = dict(rows_of(pages.failed_pages(spark, base), "page_id", "reason"))
    assert got == {3: "no_html", 4: "beyond_last_page", 8: "beyond_last_page", 9: "no_profile"}


def test_recapture_queue(spark, base):
    got = rows_of(pages.recapture_queue(spark, base).fillna(-1), "category", "snapshot_date", "page", "reason",
                  "page_id")
    assert got == [("frozen", DAY, 2, "no_html", 3), ("frozen", DAY, 3, "missing", -1),
                   ("frozen", NEXT, 2, "missing", -1), ("frozen", NEXT, 3, "missing", -1),
                   ("late", DAY, 1, "missing", -1)]
    url = pages.recapture_queue(spark, base).where("page = 2").first()["url"]
    assert url == "https://groceries.aldi.co.uk/en-GB/frozen?&page=2"


def test_facet_steps(spark, base):
    first = "page_id = 1"
    assert rows_of(steps.extract_brand_facets(spark, base).where(first), "position", "label") == [
        (2, "Acme (7)"), (3, "Giannis (3)"), (4, "Vegan (2)"), (5, "Vegetarian (9)")]
    assert rows_of(steps.extract_subcategory_facets(spark, base).where(first), "position", "label") == [
        (1, " Ice Cream (12)")]
    assert rows_of(steps.clean_facet_label(spark, base).where(first), "kind", "cleaned") == [
        ("brand", "Acme"), ("brand", "Giannis"), ("brand", "Vegan"), ("brand", "Vegetarian"),
        ("sub_category", "Ice Cream")]
    assert rows_of(steps.distinct_labels(spark, base), "label", "pages", "excluded") == [
        ("Acme", 1, False), ("Giannis", 2, True), ("Ice Cream", 2, False), ("Vegan", 2, True),
        ("Vegetarian", 2, True), ("Zest", 1, False)]
    assert rows_of(pages.brand_dictionary(spark, base), "kind", "label") == [
        ("brand", "Acme"), ("brand", "Gianni's"), ("brand", "Zest"), ("sub_category", "Ice Cream")]


def test_refreshed_brand_list_serves_name_cleaning(spark, base, scratch):
    got = sorted(map(tuple, pages.refresh_brand_list(spark, base, root=scratch).collect()))
    assert got == [("aldi", "Acme", True, True, DAY, DAY), ("aldi", "Gianni's", False, True, None, None),
                   ("aldi", "Old", True, False, None, None), ("aldi", "Zest", False, True, NEXT, NEXT),
                   ("tesco", "Zest", True, False, None, None)]
    stored = tables.brand_list(spark, scratch)
    assert brands.brand_pattern_frame(stored).first()["pattern"] == "Gianni's|Acme|Zest|Old"
    again = captures.refresh_brand_list(extract.parse_pages(tables.page_snapshots(spark, base)
                                                            .where("retailer = 'aldi' and page = 1")), stored)
    assert again.where("not listed").count() == 0


def test_realigned_products(spark, base):
    html = ('<span class="h4">£9</span>' + ALDI_PAGE
            + '<a class="p text-default-font">x</a><span class="h4">£5</span>')
    page = spark.createDataFrame([capture(1, "aldi", "a", 1, ALDI_PAGE), capture(2, "aldi", "b", 1, html)],
                                 schemas.TABLES["page_snapshots"])
    columns = ("category", "position", "product_name", "price", "weight", "own_price", "own_weight")
    got = sorted((tuple(r[c] for c in columns) for r in extract.realigned_products(page).collect()), key=str)
    own = [(1, "Fish & Chips", "£2.50", "400g"), (2, "Lemon", "£0.30", None), (3, "Peas", "£1.09", "900g")]
    # Two packs for three names: position gives Lemon the pack of Peas, and Peas no row.
    paired = [("£2.50", "400g"), ("£0.30", "900g"), (None, None)]
    assert got == ([("a", k, n, *p, price, pack) for (k, n, price, pack), p in zip(own, paired, strict=True)]
                   + [("b", k, n, None, None, price, pack) for k, n, price, pack in own])


def test_a_profile_is_enough_for_a_new_retailer(spark):
    profile = ListingProfile.from_dict({
        "retailer": "newmart", "url": "https://shop.example/{category}/{page}", "page_count": "last_number",
        "tile": {"tag": "article", "css": "card"}, "pager": {"tag": "a", "css": "page", "strip": True},
        "name": {"tag": "h2", "css": "title", "strip": True, "missing": "N/A"},
        "price": {"tag": "b", "css": "cost", "strip": True, "missing": "N/A"}})
    one = '<article class="card big"><h2 class="title"> Rye </h2><b class="cost">£2</b></article><a class="page">2</a>'
    two = '<article class="card"><h2 class="title">Oat</h2></article><article class="other"><b class="cost">£3</b></article>'
    page = spark.createDataFrame([capture(1, "newmart", "bread", 1, one), capture(2, "newmart", "bread", 2, two),
                                  capture(3, "newmart", "bread", 3, one), capture(4, "aldi", "x", 1, ALDI_PAGE)],
                                 schemas.TABLES["page_snapshots"])
    got = rows_of(extract.retailer_products(page, profile), "page", "position", "product_name", "price", "url")
    assert got == [(1, 1, "Rye", "£2", "https://shop.example/bread/1"), (2, 1, "Oat", "N/A", "https://shop.example/bread/2")]
    together = extract.extract_products(page, [*PROFILES, profile])
    assert {r["retailer"] for r in together.collect()} == {"newmart", "aldi"}
    with pytest.raises(ValueError, match="unknown profile entries"):
        ListingProfile.from_dict({"retailer": "x", "colour": "red"})


def test_scraper_parity_and_completed_history(spark, base):
    got = {tuple(r[:3]): tuple(r[3:]) for r in pages.scraper_parity(spark, base).collect()}
    # Pages give Fish & Chips 400g for £2.50 and Lemon 900g for £0.30.
    assert got[("aldi", "frozen", DAY)] == (3, 2, 2, 1 + 1)
    assert got[("aldi", "frozen", NEXT)] == (0, 2, 0, 0)
    history = rows_of(pages.complete_price_history(spark, base).where("category = 'frozen'"), "name", "snapshot_date",
                      "price", "source")
    assert history == [("Fish & Chips", DAY, 2.5, "page"), ("Fish & Chips", NEXT, 2.5, "page"), ("Gone", DAY, 1.0, "run"),
                       ("Lemon", DAY, 0.3, "run"), ("Lemon", NEXT, 0.3, "page")]
    doubled = tables.listing_rows(spark, base).unionByName(tables.listing_rows(spark, base))
    products = extract.extract_products(tables.page_snapshots(spark, base))
    again = parity.scraper_parity(doubled, tables.scrape_runs(spark, base), products.unionByName(products))
    assert {tuple(r[:3]): tuple(r[3:]) for r in again.collect()} == got


def test_extraction_drops(spark):
    days = [DAY + dt.timedelta(days=k) for k in range(5)]
    html = [aldi("abcd"), aldi("abcdef"), aldi("ab"), aldi("ab"), None]
    rows = [capture(k, "aldi", "frozen", 1, h, day) for k, (day, h) in enumerate(zip(days, html, strict=True))]
    rows += [capture(9, "aldi", "frozen", 1, html[2], days[2]), capture(10, "aldi", "frozen", 2, None, days[4])]
    counted = extract.with_latest_and_count(extract.parse_pages(
        spark.createDataFrame(rows, schemas.TABLES["page_snapshots"])))
    got = rows_of(captures.extraction_drops(counted), "snapshot_date", "extracted", "usual", "pages", "empty_pages")
    assert got == [(days[2], 2, 5.0, 1, 0), (days[4], 0, 3.0, 2, 2)]


def test_pages_go_to_python_in_batches_of_bounded_size(spark):
    pages = spark.range(24, numPartitions=1).selectExpr(
        "id page_id", "'aldi' retailer", "'c' category", "1 page", "date'2024-01-01' snapshot_date",
        "timestamp'2024-01-01 06:00:00' fetched_at", "repeat('<p>text</p>', 100000) html")
    extract.parse_pages(pages)

    def sizes(batches):
        import pyarrow as pa
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [r[0] for r in pages.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 24_000_000 and max(found) < 6_000_000
