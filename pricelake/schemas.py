"""Explicit schemas of the input tables and of the stored outputs.

Reading with a declared schema avoids schema inference on every file of a
large folder and makes a drifted file fail loudly instead of silently
changing column types.
"""

from pyspark.sql import types as T

SCRAPE_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("retailer", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("max_workers", T.IntegerType()),
    T.StructField("launched_by", T.StringType()),
    T.StructField("file_prefix", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_format", T.StringType()),
])

LISTING_ROWS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("weight", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PAGE_SNAPSHOTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("retailer", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

TRACKED_CATEGORIES = T.StructType([
    T.StructField("retailer", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("added_on", T.DateType()),
])

BRAND_LIST = T.StructType([
    T.StructField("retailer", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

ALERT_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("retailer", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("min_change_pct", T.DoubleType()),
    T.StructField("direction", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

STAPLES_BASKET = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("pack", T.StringType()),
])

TABLES = {
    "scrape_runs": SCRAPE_RUNS,
    "listing_rows": LISTING_ROWS,
    "page_snapshots": PAGE_SNAPSHOTS,
    "tracked_categories": TRACKED_CATEGORIES,
    "brand_list": BRAND_LIST,
    "alert_rules": ALERT_RULES,
    "staples_basket": STAPLES_BASKET,
}

# Raw product rows as a scraper emits them, one schema for every retailer.
RAW_PRODUCT_FIELDS = ("product_name", "price", "weight", "category")

SNAPSHOT_FILE = T.StructType([
    T.StructField(name, T.StringType()) for name in RAW_PRODUCT_FIELDS
])

# What the HTML parse yields for one captured page (html dropped).
PARSED_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("retailer", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("prices", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.StringType())),
    T.StructField("pager_texts", T.ArrayType(T.StringType())),
    T.StructField("facets", T.ArrayType(T.StringType())),
    T.StructField("brand_at", T.IntegerType()),
    T.StructField("error", T.StringType()),
])
