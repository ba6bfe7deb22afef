"""Jobs that read captured listing pages (``page_snapshots``).

Each job takes the session and the folder holding the tables and returns a
DataFrame.  Filters on retailer, category, page and date are applied to the
scan before the HTML parse, where Parquet can still skip data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import captures, extract, parity, prices
from pricelake.session import new_work_dir
from pricelake.sources import tables


def _counted(pages: DataFrame) -> DataFrame:
    return extract.with_latest_and_count(extract.parse_pages(pages))


def parsed_pages(spark: SparkSession, base: str) -> DataFrame:
    """Field lists, pager texts and facets of every captured page."""
    return extract.parse_pages(tables.page_snapshots(spark, base))


def page_counts(spark: SparkSession, base: str) -> DataFrame:
    """Page count or advertised total read from every captured first page."""
    pages = tables.page_snapshots(spark, base).where(F.col("page") == 1)
    return captures.page_counts(extract.parse_pages(pages))


def latest_page_captures(spark: SparkSession, base: str) -> DataFrame:
    """The last capture of each page per retailer, category and date."""
    return extract.latest_captures(tables.page_snapshots(spark, base))


def category_products(spark: SparkSession, base: str, retailer: str = "aldi",
                      category: str = "frozen-meals") -> DataFrame:
    """Raw product rows of one retailer category on every snapshot date."""
    pages = tables.page_snapshots(spark, base).where(
        (F.col("retailer") == retailer) & (F.col("category") == category))
    return extract.extract_products(pages)


def all_products(spark: SparkSession, base: str) -> DataFrame:
    """Raw product rows of every enabled tracked category, in one job."""
    pages = extract.tracked_pages(tables.page_snapshots(spark, base),
                                  tables.tracked_categories(spark, base))
    return extract.extract_products(pages)


def crawl_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Listing URLs to fetch per enabled tracked category and date."""
    pages = extract.tracked_pages(tables.page_snapshots(spark, base),
                                  tables.tracked_categories(spark, base))
    return captures.crawl_manifest(_counted(pages.where(F.col("page") == 1)))


def page_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Pages expected, captured, missing, failed and beyond, per category-date."""
    return captures.page_coverage(_counted(tables.page_snapshots(spark, base)))


def category_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Products extracted against the advertised total, per category-date."""
    return captures.category_coverage(_counted(tables.page_snapshots(spark, base)))


def failed_pages(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Latest page captures without product rows, kept as a rejects table.

    A run with the ``root`` of an earlier one adds new rejects and takes out
    pages that have been captured again.
    """
    sink = captures.rejects_table(spark, root or new_work_dir(spark, "rejects"))
    sink.deliver(captures.failed_pages(_counted(tables.page_snapshots(spark, base))))
    return sink.read()


def misaligned_pages(spark: SparkSession, base: str) -> DataFrame:
    """aldi pages whose name, price and weight lists differ in length."""
    pages = tables.page_snapshots(spark, base).where(F.col("retailer") == "aldi")
    return captures.misaligned_pages(_counted(pages))


def brand_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Brand and sub-category lists from aldi first-page facets."""
    pages = tables.page_snapshots(spark, base).where(
        (F.col("retailer") == "aldi") & (F.col("page") == 1))
    return captures.brand_dictionary(extract.parse_pages(pages))


def unchanged_captures(spark: SparkSession, base: str) -> DataFrame:
    """Captures identical to the previous capture of the same page."""
    return captures.unchanged_captures(tables.page_snapshots(spark, base))


def late_captures(spark: SparkSession, base: str) -> DataFrame:
    """Pages fetched after their snapshot date."""
    return captures.late_captures(tables.page_snapshots(spark, base))


def capture_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of days with no capture of an enabled tracked category."""
    return captures.capture_gaps(tables.page_snapshots(spark, base),
                                 tables.tracked_categories(spark, base))


def recapture_queue(spark: SparkSession, base: str) -> DataFrame:
    """Pages of tracked categories to fetch again, with URL and reason."""
    pages = extract.tracked_pages(tables.page_snapshots(spark, base),
                                  tables.tracked_categories(spark, base))
    return captures.recapture_queue(_counted(pages))


def realigned_products(spark: SparkSession, base: str) -> DataFrame:
    """aldi products with the price and pack beside their name on the page."""
    return extract.realigned_products(
        tables.page_snapshots(spark, base).where(F.col("retailer") == "aldi")).drop("retailer")


def refresh_brand_list(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge the brands that aldi pages show into the stored brand list.

    The merged list is written as the ``brand_list`` table of folder ``root``,
    where every job that cleans names can read it.  Listed rows are kept as
    they are; a new brand is dated by the first page that shows it.
    """
    root = root or new_work_dir(spark, "brand-list")
    pages = tables.page_snapshots(spark, base).where(
        (F.col("retailer") == "aldi") & (F.col("page") == 1))
    listed = tables.brand_list(spark, base)
    path = f"{root}/merge"
    captures.refresh_brand_list(extract.parse_pages(pages), listed).write.mode("overwrite").parquet(path)
    merged = spark.read.parquet(path)
    new = merged.where(~F.col("listed")).select(
        "retailer", "brand", F.lit("facet").alias("source"),
        F.coalesce("first_seen", F.current_date()).alias("added_on"))
    listed.unionByName(new).coalesce(1).write.mode("overwrite").parquet(
        tables.table_path(root, "brand_list"))
    return merged


def scraper_parity(spark: SparkSession, base: str) -> DataFrame:
    """What scraper runs wrote against what the same days' pages show."""
    return parity.scraper_parity(tables.listing_rows(spark, base), tables.scrape_runs(spark, base),
                                 extract.extract_products(tables.page_snapshots(spark, base)))


def complete_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Daily prices from scraper runs, completed from captured pages."""
    daily = prices.daily_prices(tables.listing_rows(spark, base), tables.scrape_runs(spark, base))
    return parity.complete_price_history(
        daily, extract.extract_products(tables.page_snapshots(spark, base)))


def extraction_drops(spark: SparkSession, base: str) -> DataFrame:
    """Category captures that suddenly yield far fewer products than usual."""
    return captures.extraction_drops(_counted(tables.page_snapshots(spark, base)))
