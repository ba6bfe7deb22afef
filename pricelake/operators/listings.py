"""Jobs over raw listing rows: cleaning, unit prices, brands and row health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.brands import matched_brand
from pricelake.functions.cleaning import (clean_columns, name_before_digit,
                                          price_value, product_key_columns)
from pricelake.functions.text import is_blank_name, strip_ws
from pricelake.functions.units import normalized_unit_price
from pricelake.operators.prices import latest_run_first, with_runs
from pricelake.operators.ranking import top_k_per_group

LISTING_KEY = ("run_id", "category", "page", "position")


def clean_products(listing: DataFrame, pattern: str) -> DataFrame:
    """Typed, unit-priced rows with brand-free names (one per input row)."""
    return clean_columns(listing, pattern).select(
        *LISTING_KEY, "product_name", "price", "weight", "unit", "price_per_unit",
        "loaded_at")


def unit_price_normalized(listing: DataFrame) -> DataFrame:
    """Price per kilogram, litre or item for every listing row."""
    return normalized_unit_price(listing).select(
        *LISTING_KEY, "product_name", "price_gbp", "base_qty", "base_unit", "unit_price")


def matched_brands(listing: DataFrame, pattern: str) -> DataFrame:
    """The brand each name carries: leftmost, then longest, match."""
    return listing.select(*LISTING_KEY, "product_name",
                          matched_brand(name_before_digit(F.col("product_name")),
                                        pattern).alias("brand"))


def cheapest_unit_price(listing: DataFrame, runs: DataFrame, k: int = 5) -> DataFrame:
    """The k lowest unit prices per retailer, category, date and base unit."""
    rows = with_runs(normalized_unit_price(listing), runs)
    rows = rows.where(F.col("unit_price").isNotNull() & F.col("product_name").isNotNull()
                      & (strip_ws(F.col("product_name")) != "N/A"))
    group = ["retailer", "category", "snapshot_date", "base_unit"]
    best = (product_key_columns(rows)
            .groupBy(*group, "name", "pack").agg(F.min("unit_price").alias("unit_price")))
    w = Window.partitionBy(*group).orderBy("unit_price", "name", "pack")
    return (best.withColumn("rank_no", F.row_number().over(w))
            .where(F.col("rank_no") <= k)
            .select(*group, "rank_no", "name", "pack", "unit_price"))


def shrinkflation(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Packs that shrank while the price held or rose, date to date."""
    rows = with_runs(normalized_unit_price(listing), runs)
    rows = rows.where(F.col("price_gbp").isNotNull() & F.col("base_qty").isNotNull()
                      & F.col("product_name").isNotNull()
                      & (strip_ws(F.col("product_name")) != "N/A"))
    rows = product_key_columns(rows)
    key = ["retailer", "name", "base_unit"]
    daily = (rows.groupBy(*key, "snapshot_date")
             .agg(F.min(latest_run_first(F.col("base_qty"))).alias("q"),
                  F.min(latest_run_first(F.col("price_gbp"))).alias("p"))
             .select(*key, "snapshot_date", F.col("q.v").alias("qty"),
                     F.col("p.v").alias("price")))
    w = Window.partitionBy(*key).orderBy("snapshot_date")
    return (daily.withColumn("prev_date", F.lag("snapshot_date").over(w))
            .withColumn("prev_qty", F.lag("qty").over(w))
            .withColumn("prev_price", F.lag("price").over(w))
            .where((F.col("qty") < F.col("prev_qty")) & (F.col("price") >= F.col("prev_price")))
            .select(*key, "snapshot_date", "prev_date", "prev_qty", "qty",
                    "prev_price", "price"))


def data_quality_report(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Counts of null, sentinel, untrimmed, unparsable and late raw values."""
    rows = with_runs(listing, runs, "left")
    name, price, weight = F.col("product_name"), F.col("price"), F.col("weight")
    trimmed_price = strip_ws(price)
    sentinel = trimmed_price.isin("Out of Stock", "N/A")
    late = F.col("loaded_at") > F.col("started_at") + F.expr("interval 24 hours")
    return (rows.groupBy("retailer", "snapshot_date")
            .agg(F.count("*").alias("row_count"),
                 F.count_if(name.isNull()).alias("null_name"),
                 F.count_if(strip_ws(name) == "N/A").alias("na_name"),
                 F.count_if(name.isNotNull() & (strip_ws(name) != name)).alias("untrimmed_name"),
                 F.count_if(price.isNull()).alias("null_price"),
                 F.count_if(sentinel).alias("sentinel_price"),
                 F.count_if(price.isNotNull() & ~sentinel
                            & price_value(price).isNull()).alias("unparsed_price"),
                 F.count_if(weight.isNull()).alias("null_weight"),
                 F.count_if(weight.isNotNull() & ~weight.rlike("[0-9]")).alias("no_quantity"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows")))


def duplicate_listings(listing: DataFrame) -> DataFrame:
    """Products listed more than once in one run and category.

    Rows are shuffled once, by product; distinct rows, then places, then
    products are counted where they lie.
    """
    key = ["run_id", "category", "name", "pack"]
    rows = product_key_columns(listing.where(~is_blank_name(F.col("product_name"))))
    others = [c for c in listing.columns if c not in (*key, "page", "position")]
    by_place = (rows.select(*key, "page", "position", *others).repartition(*key)
                .groupBy(*key, "page", "position", *others).agg(F.count("*").alias("copies"))
                .groupBy(*key, "page", "position")
                .agg(F.sum("copies").alias("copies"), F.count("*").alias("distinct_rows")))
    is_place = F.col("page").isNotNull() & F.col("position").isNotNull()
    return (by_place.groupBy(*key)
            .agg(F.sum("copies").alias("copies"), F.count_if(is_place).alias("places"),
                 F.sum("distinct_rows").alias("distinct_rows"))
            .where(F.col("copies") > 1)
            .withColumn("exact_copies", F.col("copies") - F.col("distinct_rows"))
            .drop("distinct_rows"))


def brand_share(listing: DataFrame, runs: DataFrame, pattern: str) -> DataFrame:
    """Share of listings per matched brand (NULL = none) per category and month."""
    rows = with_runs(matched_brands(listing, pattern), runs)
    counts = (rows.withColumn("month", F.trunc("snapshot_date", "month"))
              .groupBy("retailer", "category", "month", "brand")
              .agg(F.count("*").alias("listings")))
    total = Window.partitionBy("retailer", "category", "month")
    return counts.withColumn("share", F.col("listings") / F.sum("listings").over(total))


def top_brands(listing: DataFrame, runs: DataFrame, pattern: str, k: int = 10) -> DataFrame:
    """The k most listed brands per retailer.

    Counts are exact (a partially aggregated group-by over a handful of
    brands costs no more than a sketch) and so lie within any stated error.
    """
    counts = (with_runs(matched_brands(listing, pattern), runs)
              .where(F.col("brand").isNotNull())
              .groupBy("retailer", "brand").agg(F.count("*").alias("listings")))
    w = Window.partitionBy("retailer").orderBy(F.col("listings").desc(), F.col("brand"))
    return (counts.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
            .select("retailer", "brand", "listings"))


def audit_sample(listing: DataFrame, runs: DataFrame, n: int = 25, seed: int = 7) -> DataFrame:
    """Stratified uniform sample of min(n, rows) rows per retailer and category.

    Each row's key is a hash of the seed and all its values, so the sample does
    not depend on how rows are partitioned; a stratum keeps its n smallest keys.
    Identical rows have one key and rank next to each other.  Strata are split by a
    salt first, so a huge category never sorts in one task.
    """
    rows = (with_runs(listing, runs, "left")
            .withColumn("_u", F.xxhash64(F.lit(seed), *listing.columns)))
    sample = top_k_per_group(rows, ["retailer", "category"], [F.col("_u")], n,
                             salt=F.xxhash64("_u"), rank_col="_rank")
    return sample.select("retailer", "snapshot_date", "run_id", "category", "page",
                         "position", "product_name", "price", "weight", "loaded_at")


def approx_distinct_products(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per retailer and month."""
    return (daily.withColumn("month", F.trunc("snapshot_date", "month"))
            .groupBy("retailer", "month")
            .agg(F.approx_count_distinct(F.struct("name", "pack"), rsd)
                 .alias("distinct_products")))


def approx_price_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile per retailer and category, by sketch."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (daily.groupBy("retailer", "category")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("retailer", "category", "n",
                    *[F.col("q")[i].alias(c) for i, c in
                      enumerate(("p25", "p50", "p75", "p90"))]))

