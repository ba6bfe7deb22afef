"""Products that scraper runs wrote beside products read from captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.cleaning import price_value, product_key_columns
from pricelake.functions.text import is_blank_name
from pricelake.functions.units import price_gbp
from pricelake.operators.prices import PRODUCT

CATEGORY_DAY = ("retailer", "category", "snapshot_date")


def scraper_parity(listing: DataFrame, runs: DataFrame, extracted: DataFrame) -> DataFrame:
    """Per category and date: products written, extracted, on both sides, at one price.

    ``extracted`` has the rows of ``extract_products``.  Rows of both sides are
    reduced to one per product and price, then per product, then per category
    and date, each time before they are shuffled.
    """
    fields = [*CATEGORY_DAY, "product_name", "price", "weight"]
    written = listing.join(runs.select("run_id", "retailer", "snapshot_date"), "run_id")
    both = (written.select(*fields, F.lit(True).alias("written"))
            .unionByName(extracted.select(*fields, F.lit(False).alias("written")))
            .where(~is_blank_name(F.col("product_name"))))
    product = [*CATEGORY_DAY, "name", "pack"]
    sides = [F.max("written").alias("written"), F.max(~F.col("written")).alias("extracted")]
    by_price = (product_key_columns(both).withColumn("price", price_gbp(F.col("price")))
                .groupBy(*product, "price").agg(*sides))
    same = F.col("price").isNotNull() & F.col("written") & F.col("extracted")
    by_product = by_price.groupBy(*product).agg(
        F.max("written").alias("written"), F.max("extracted").alias("extracted"), F.max(same).alias("same"))
    return by_product.groupBy(*CATEGORY_DAY).agg(
        F.count_if("written").alias("written"), F.count_if("extracted").alias("extracted"),
        F.count_if(F.col("written") & F.col("extracted")).alias("common"),
        F.count_if("same").alias("same_price"))


def complete_price_history(daily: DataFrame, extracted: DataFrame) -> DataFrame:
    """Daily prices, completed by page prices where no run saw the product.

    A product that only pages show on a date gets their lowest price and the
    alphabetically smallest category.
    """
    key = [*PRODUCT, "snapshot_date"]
    shown = (extracted.withColumn("price", price_value(F.col("price")))
             .where(F.col("price").isNotNull() & ~is_blank_name(F.col("product_name"))))
    from_pages = (product_key_columns(shown).groupBy(*key)
                  .agg(F.min("price").alias("price"), F.min("category").alias("category"))
                  .select(*key, F.struct(F.lit("page").alias("source"), "price", "category").alias("row")))
    from_runs = daily.select(*key, F.struct(F.lit("run").alias("source"), "price", "category").alias("row"))
    # "run" comes after "page", so the greatest row is the written one if there is any.
    return (from_runs.unionByName(from_pages).groupBy(*key).agg(F.max("row").alias("row"))
            .select(*key, "row.category", "row.price", "row.source"))
