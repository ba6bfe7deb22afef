"""Jobs that read raw listing rows, scraper runs and the brand list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.functions import brands
from pricelake.operators import listings, prices, rivals, runs
from pricelake.sources import tables


def _pattern(spark: SparkSession, base: str) -> str:
    return brands.brand_pattern(tables.brand_list(spark, base))


def brand_pattern(spark: SparkSession, base: str) -> DataFrame:
    """The longest-first alternation that removes brands, and its size."""
    return brands.brand_pattern_frame(tables.brand_list(spark, base))


def clean_products(spark: SparkSession, base: str) -> DataFrame:
    """Typed, unit-priced, brand-free listing rows."""
    return listings.clean_products(tables.listing_rows(spark, base), _pattern(spark, base))


def matched_brand(spark: SparkSession, base: str) -> DataFrame:
    """The brand each listing's name carries."""
    return listings.matched_brands(tables.listing_rows(spark, base), _pattern(spark, base))


def unit_price_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Price per kilogram, litre or item for every listing row."""
    return listings.unit_price_normalized(tables.listing_rows(spark, base))


def out_of_stock_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of rows without a price per retailer, category and date."""
    return prices.out_of_stock_rate(tables.listing_rows(spark, base),
                                    tables.scrape_runs(spark, base))


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Raw value health per retailer and run date."""
    return listings.data_quality_report(tables.listing_rows(spark, base),
                                        tables.scrape_runs(spark, base))


def duplicate_listings(spark: SparkSession, base: str) -> DataFrame:
    """Products listed more than once in one run and category."""
    return listings.duplicate_listings(tables.listing_rows(spark, base))


def cheapest_unit_price(spark: SparkSession, base: str) -> DataFrame:
    """Five lowest unit prices per category, date and base unit."""
    return listings.cheapest_unit_price(tables.listing_rows(spark, base),
                                        tables.scrape_runs(spark, base))


def shrinkflation(spark: SparkSession, base: str) -> DataFrame:
    """Packs that shrank while the price held or rose."""
    return listings.shrinkflation(tables.listing_rows(spark, base),
                                  tables.scrape_runs(spark, base))


def brand_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of listings per brand, category and month."""
    return listings.brand_share(tables.listing_rows(spark, base),
                                tables.scrape_runs(spark, base), _pattern(spark, base))


def approx_top_brands(spark: SparkSession, base: str) -> DataFrame:
    """The ten most listed brands per retailer."""
    return listings.top_brands(tables.listing_rows(spark, base),
                               tables.scrape_runs(spark, base), _pattern(spark, base))


def audit_sample(spark: SparkSession, base: str, n: int = 25, seed: int = 7) -> DataFrame:
    """Seeded stratified sample of raw rows per retailer and category."""
    return listings.audit_sample(tables.listing_rows(spark, base),
                                 tables.scrape_runs(spark, base), n, seed)


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows written and categories requested per scraper run."""
    return runs.run_summary(tables.scrape_runs(spark, base), tables.listing_rows(spark, base))


def run_health(spark: SparkSession, base: str) -> DataFrame:
    """Runs, crashes, reruns and durations per retailer and month."""
    return runs.run_health(tables.scrape_runs(spark, base))


def snapshot_paths(spark: SparkSession, base: str) -> DataFrame:
    """The dated snapshot path of every run."""
    return runs.snapshot_paths(tables.scrape_runs(spark, base))


def untracked_categories(spark: SparkSession, base: str) -> DataFrame:
    """Category reconciliation across the four sources."""
    return runs.untracked_categories(
        tables.tracked_categories(spark, base), tables.scrape_runs(spark, base),
        tables.listing_rows(spark, base), tables.page_snapshots(spark, base))


def stockout_spells(spark: SparkSession, base: str) -> DataFrame:
    """How long each product stayed out of stock, and when it came back."""
    return prices.stockout_spells(tables.listing_rows(spark, base), tables.scrape_runs(spark, base))


def cheaper_equivalents(spark: SparkSession, base: str) -> DataFrame:
    """The cheapest equivalent of each product per kilogram, litre or item."""
    return rivals.cheaper_equivalents(tables.listing_rows(spark, base),
                                      tables.scrape_runs(spark, base), _pattern(spark, base))
