"""The building blocks of extraction and cleaning, each as its own job.

Each job runs one step over the whole input tables, so the step can be
inspected, tested and timed alone: scanning pages, category seeds, listing
URLs and page manifests, the per-layout readers, the facet-label steps and
every column rule of the listing cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions import brands, cleaning, text
from pricelake.operators import captures, extract
from pricelake.operators.captures import NOT_BRANDS
from pricelake.operators.extract import listing_url
from pricelake.sources import tables

LISTING_KEY = ("run_id", "category", "page", "position")


def scan_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every captured page, read with the page table's explicit schema."""
    return tables.page_snapshots(spark, base)


def category_seeds(spark: SparkSession, base: str) -> DataFrame:
    """The categories each retailer's scraper is to cover (enabled ones)."""
    return (tables.tracked_categories(spark, base).where(F.col("enabled"))
            .select("retailer", "category").distinct())


def listing_urls(spark: SparkSession, base: str) -> DataFrame:
    """For every capture, the URL its retailer's template gives, and whether
    the URL actually requested was that one (extra query parameters differ)."""
    pages = tables.page_snapshots(spark, base)
    built = listing_url(F.col("retailer"), F.col("category"), F.col("page"))
    return pages.select("page_id", "retailer", "category", "page", "url",
                        built.alias("listing_url"), (F.col("url") == built).alias("same_url"))


def page_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Pages 1..n to fetch per tracked category and date (none when n is 0)."""
    pages = extract.tracked_pages(tables.page_snapshots(spark, base),
                                  tables.tracked_categories(spark, base))
    counted = extract.with_latest_and_count(extract.parse_pages(pages.where(F.col("page") == 1)))
    return captures.crawl_manifest(counted).drop("url")


def _page_counts_of(spark: SparkSession, base: str, retailer: str) -> DataFrame:
    pages = tables.page_snapshots(spark, base).where(
        (F.col("retailer") == retailer) & (F.col("page") == 1))
    return captures.page_counts(extract.parse_pages(pages))


def page_count_first_number(spark: SparkSession, base: str) -> DataFrame:
    """aldi page counts: the first number of the first pager element."""
    return _page_counts_of(spark, base, "aldi")


def page_count_last_link(spark: SparkSession, base: str) -> DataFrame:
    """tesco page counts: the last pager text when it is all digits."""
    return _page_counts_of(spark, base, "tesco")


def advertised_total(spark: SparkSession, base: str) -> DataFrame:
    """ocado advertised product totals: first number of the total text."""
    return _page_counts_of(spark, base, "ocado")


def _parsed(spark: SparkSession, base: str, retailer: str) -> DataFrame:
    pages = tables.page_snapshots(spark, base).where(F.col("retailer") == retailer)
    return extract.parse_pages(pages)


def extract_field_lists(spark: SparkSession, base: str) -> DataFrame:
    """aldi page-wide name, price and pack lists, untrimmed."""
    return _parsed(spark, base, "aldi").select(
        "page_id", "category", "snapshot_date", "page", "names", "prices", "weights", "error")


def _tiles(parsed: DataFrame, with_weight: bool) -> DataFrame:
    zipped = F.arrays_zip(F.col("names").alias("product_name"), F.col("prices").alias("price"),
                          F.col("weights").alias("weight"))
    return (parsed.select("page_id", "category", "snapshot_date", "page",
                          F.posexplode(zipped))
            .select("page_id", "category", "snapshot_date", "page",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("col.product_name").alias("product_name"),
                    F.col("col.price").alias("price"),
                    *([F.col("col.weight").alias("weight")] if with_weight else [])))


def extract_tiles_text(spark: SparkSession, base: str) -> DataFrame:
    """tesco tiles: stripped name and price, sentinels when absent."""
    return _tiles(_parsed(spark, base, "tesco"), with_weight=False)


def extract_tiles_attr(spark: SparkSession, base: str) -> DataFrame:
    """ocado tiles: stripped title attribute, price and pack text."""
    return _tiles(_parsed(spark, base, "ocado"), with_weight=True)


def _facets(spark: SparkSession, base: str) -> DataFrame:
    pages = tables.page_snapshots(spark, base).where(
        (F.col("retailer") == "aldi") & (F.col("page") == 1))
    return (extract.parse_pages(pages).where(F.col("brand_at").isNotNull())
            .select("page_id", "category", "snapshot_date", "brand_at",
                    F.posexplode("facets").alias("pos", "label")))


def extract_brand_facets(spark: SparkSession, base: str) -> DataFrame:
    """Raw facet labels after the Brand heading of aldi first pages."""
    return (_facets(spark, base).where(F.col("pos") >= F.col("brand_at"))
            .select("page_id", "category", "snapshot_date",
                    (F.col("pos") + 1).cast("int").alias("position"), "label"))


def extract_subcategory_facets(spark: SparkSession, base: str) -> DataFrame:
    """Raw facet labels before the Brand heading of aldi first pages."""
    return (_facets(spark, base).where(F.col("pos") < F.col("brand_at"))
            .select("page_id", "category", "snapshot_date",
                    (F.col("pos") + 1).cast("int").alias("position"), "label"))


def clean_facet_label(spark: SparkSession, base: str) -> DataFrame:
    """Facet labels with count groups removed: brands stripped on the right,
    sub-categories on both sides."""
    facets = _facets(spark, base).withColumn(
        "no_count", F.regexp_replace("label", r"(?U)\(\d+\)", ""))
    is_brand = F.col("pos") >= F.col("brand_at")
    cleaned = F.when(is_brand, F.regexp_replace("no_count", f"{text.WS}+$", "")).otherwise(
        text.strip_ws(F.col("no_count")))
    return facets.select("page_id", (F.col("pos") + 1).cast("int").alias("position"),
                         F.when(is_brand, "brand").otherwise("sub_category").alias("kind"),
                         "label", cleaned.alias("cleaned"))


def distinct_labels(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cleaned labels per kind, before brand corrections, with the
    number of pages showing each and whether a correction removes it."""
    labels = clean_facet_label(spark, base)
    return (labels.groupBy("kind", "cleaned")
            .agg(F.count_distinct("page_id").alias("pages"))
            .withColumn("excluded", (F.col("kind") == "brand") & F.col("cleaned").isin(*NOT_BRANDS))
            .withColumnRenamed("cleaned", "label"))


def _listing(spark: SparkSession, base: str) -> DataFrame:
    return tables.listing_rows(spark, base)


def strip_currency(spark: SparkSession, base: str) -> DataFrame:
    """Price text with every pound sign deleted."""
    return _listing(spark, base).select(
        *LISTING_KEY, "price", F.replace(F.col("price"), F.lit("£"), F.lit("")).alias("stripped"))


def extract_unit(spark: SparkSession, base: str) -> DataFrame:
    """First letter run of the pack text ending at a word boundary."""
    return _listing(spark, base).select(*LISTING_KEY, "weight",
                                        cleaning.pack_unit(F.col("weight")).alias("unit"))


def extract_quantity(spark: SparkSession, base: str) -> DataFrame:
    """First digit run of the pack text, as a number."""
    return _listing(spark, base).select(*LISTING_KEY, "weight",
                                        cleaning.pack_quantity(F.col("weight")).alias("quantity"))


def truncate_name(spark: SparkSession, base: str) -> DataFrame:
    """The product name up to its first digit (NULL when it starts with one)."""
    return _listing(spark, base).select(
        *LISTING_KEY, "product_name",
        cleaning.name_before_digit(F.col("product_name")).alias("truncated"))


def cast_columns(spark: SparkSession, base: str) -> DataFrame:
    """Price and pack quantity as doubles; unreadable values are NULL."""
    return _listing(spark, base).select(
        *LISTING_KEY, cleaning.price_value(F.col("price")).alias("price"),
        cleaning.pack_quantity(F.col("weight")).alias("weight"))


def price_per_unit(spark: SparkSession, base: str) -> DataFrame:
    """Price over pack quantity, NULL for a missing value or zero quantity."""
    price = cleaning.price_value(F.col("price"))
    qty = cleaning.pack_quantity(F.col("weight"))
    return _listing(spark, base).select(*LISTING_KEY, price.alias("price"), qty.alias("weight"),
                                        cleaning.unit_price(price, qty).alias("price_per_unit"))


def remove_brands(spark: SparkSession, base: str) -> DataFrame:
    """Product names with every brand occurrence deleted, longest first."""
    pattern = brands.brand_pattern(tables.brand_list(spark, base))
    return _listing(spark, base).select(
        *LISTING_KEY, "product_name",
        cleaning.remove_pattern(F.col("product_name"), pattern).alias("without_brands"))


def normalize_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """Product names with white space runs made one space and ends trimmed."""
    return _listing(spark, base).select(
        *LISTING_KEY, "product_name", text.collapse_ws(F.col("product_name")).alias("normalized"))


def zip_fields(spark: SparkSession, base: str) -> DataFrame:
    """aldi field lists paired by position and cut to the shortest, for every
    capture (a title-less name link empties the page)."""
    parsed = _parsed(spark, base, "aldi").where(F.col("error").isNull())
    return (extract.explode_products(parsed.select("page_id", *extract.PAGE_KEY, "page", "names",
                                                   "prices", "weights"))
            .select("retailer", "category", "snapshot_date", "page", "position",
                    "product_name", "price", "weight"))


def fill_missing_fields(spark: SparkSession, base: str) -> DataFrame:
    """Tile fields the page lacked, filled with the scraper's sentinel:
    ``N/A`` for names, prices and packs, ``Out of Stock`` for tesco prices."""
    tiles = (_parsed(spark, base, "tesco").unionByName(_parsed(spark, base, "ocado"))
             .where(F.col("error").isNull()))
    zipped = F.arrays_zip(F.col("names").alias("product_name"), F.col("prices").alias("price"),
                          F.col("weights").alias("weight"))
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"t.{name}").alias("value"))
                       for name in ("product_name", "price", "weight")])
    return (tiles.select("page_id", "retailer", "category", "snapshot_date", "page",
                         F.posexplode(zipped).alias("pos", "t"))
            .select("page_id", "retailer", "category", "snapshot_date", "page",
                    (F.col("pos") + 1).cast("int").alias("position"), F.explode(fields).alias("f"))
            .select("page_id", "retailer", "category", "snapshot_date", "page", "position",
                    "f.field", "f.value")
            .where(F.col("value").isin("N/A", "Out of Stock")))


def tag_category(spark: SparkSession, base: str) -> DataFrame:
    """Product rows of every captured page, each with its page's category."""
    parsed = extract.parse_pages(tables.page_snapshots(spark, base))
    return extract.explode_products(parsed.where(F.col("error").isNull()))
