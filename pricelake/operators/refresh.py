"""From captured pages to cleaned lake rows, with a per-retailer report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.cleaning import clean_columns
from pricelake.operators.extract import (explode_products, parse_pages, readable_pages,
                                         with_latest_and_count)

PAGE_LAKE_COLUMNS = ("retailer", "category", "snapshot_date", "page", "position",
                     "product_name", "price", "weight", "unit", "price_per_unit")


def clean_page_products(products: DataFrame, pattern: str) -> DataFrame:
    """Extracted product rows cleaned by the listing cleaning rules."""
    return clean_columns(products, pattern).select(*PAGE_LAKE_COLUMNS)


def counted_tracked_pages(pages: DataFrame, tracked: DataFrame) -> DataFrame:
    """Parsed pages of enabled tracked categories, with latest/page-count marks."""
    enabled = tracked.where(F.col("enabled")).select("retailer", "category").distinct()
    chosen = pages.join(F.broadcast(enabled), ["retailer", "category"], "left_semi")
    return with_latest_and_count(parse_pages(chosen))


def refresh_rows(counted: DataFrame, pattern: str) -> DataFrame:
    """Cleaned product rows of the pages a scraper run would read."""
    good = readable_pages(counted).where(F.col("error").isNull())
    return clean_page_products(explode_products(good), pattern)


def refresh_report(counted: DataFrame, tracked: DataFrame, rows: DataFrame) -> DataFrame:
    """Per retailer: categories requested and with products, pages, products."""
    enabled = tracked.where(F.col("enabled")).select("retailer", "category").distinct()
    requested = (tracked.select("retailer").distinct()
                 .join(enabled.groupBy("retailer").agg(F.count("*").alias("categories_requested")),
                       "retailer", "left"))
    read = readable_pages(counted)
    pages = read.groupBy("retailer").agg(
        F.count("*").alias("pages_read"),
        F.count_if(F.col("error").isNotNull()).alias("pages_failed"))
    products = rows.groupBy("retailer").agg(
        F.count("*").alias("products"),
        F.count_distinct("category").alias("categories_with_products"))
    return (requested.join(pages, "retailer", "left").join(products, "retailer", "left")
            .select("retailer",
                    F.coalesce("categories_requested", F.lit(0)).cast("int")
                    .alias("categories_requested"),
                    F.coalesce("categories_with_products", F.lit(0)).cast("int")
                    .alias("categories_with_products"),
                    F.coalesce("pages_read", F.lit(0)).cast("bigint").alias("pages_read"),
                    F.coalesce("pages_failed", F.lit(0)).cast("bigint").alias("pages_failed"),
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products")))

