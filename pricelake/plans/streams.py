"""Incremental jobs over the table folders, run until the input is consumed.

``listing_rows`` and ``page_snapshots`` are read as file streams (all Parquet
files of the table); the small lookup tables are static.
Each call writes under a fresh folder of the shared root and returns the
final state of its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.functions import brands
from pricelake.operators import history, prices
from pricelake.session import new_work_dir
from pricelake.sources import tables
from pricelake.streaming import jobs


def _table_stream(spark: SparkSession, base: str, name: str, source: str | None) -> DataFrame:
    """Table ``name`` of ``base``, one file or a folder of files, or the files in ``source``.

    A file stream takes a single file only by a pattern, so the name is given as one.
    """
    return jobs.file_stream(spark, source or tables.table_path(base, f"{{{name}}}"), schemas.TABLES[name])


def _listing_stream(spark: SparkSession, base: str, source: str | None) -> DataFrame:
    return _table_stream(spark, base, "listing_rows", source)


def _page_stream(spark: SparkSession, base: str, source: str | None) -> DataFrame:
    return _table_stream(spark, base, "page_snapshots", source)


def streaming_price_changes(spark: SparkSession, base: str, source: str | None = None,
                            root: str | None = None) -> DataFrame:
    """Price changes kept exact as listing rows stream in, late rows included."""
    root = root or new_work_dir(spark, "stream-changes")
    return jobs.price_changes_stream(spark, _listing_stream(spark, base, source),
                                     tables.scrape_runs(spark, base), root)


def streaming_clean_products(spark: SparkSession, base: str, source: str | None = None,
                             root: str | None = None) -> DataFrame:
    """Cleaned rows appended to the partitioned lake exactly once."""
    root = root or new_work_dir(spark, "stream-clean")
    pattern = brands.brand_pattern(tables.brand_list(spark, base))
    return jobs.clean_products_stream(spark, _listing_stream(spark, base, source),
                                      tables.scrape_runs(spark, base), pattern, root)


def incremental_ingest(spark: SparkSession, base: str, source: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Captured pages streamed into the cleaned, partitioned lake."""
    root = root or new_work_dir(spark, "stream-ingest")
    pattern = brands.brand_pattern(tables.brand_list(spark, base))
    return jobs.ingest_pages_stream(spark, _page_stream(spark, base, source),
                                    tables.tracked_categories(spark, base), pattern, root)


def streaming_capture_monitor(spark: SparkSession, base: str, source: str | None = None,
                              root: str | None = None) -> DataFrame:
    """Captured, failed and late page counts per retailer and date."""
    root = root or new_work_dir(spark, "stream-monitor")
    return jobs.capture_monitor_stream(spark, _page_stream(spark, base, source), root)


def streaming_category_counts(spark: SparkSession, base: str, source: str | None = None,
                              root: str | None = None) -> DataFrame:
    """Listing rows per category and load day, by event-time windows."""
    root = root or new_work_dir(spark, "stream-counts")
    return jobs.category_counts_stream(spark, _listing_stream(spark, base, source), root)


def price_history_scd(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Price validity intervals, merged into a stored history table."""
    root = root or new_work_dir(spark, "history")
    daily = prices.daily_prices(tables.listing_rows(spark, base), tables.scrape_runs(spark, base))
    history.merge_daily(spark, root, daily, build=("price_history",))
    return history.read_table(spark, root, "price_history")


def product_dimension_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Product dimension merged from daily prices into a stored table."""
    root = root or new_work_dir(spark, "history")
    daily = prices.daily_prices(tables.listing_rows(spark, base), tables.scrape_runs(spark, base))
    history.merge_daily(spark, root, daily, build=("product_dimension",))
    return history.read_table(spark, root, "product_dimension")
