"""How products fare beside their equivalents at any retailer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.cleaning import clean_name, product_key_columns
from pricelake.functions.text import is_blank_name
from pricelake.functions.units import normalized_unit_price
from pricelake.operators.prices import PRODUCT, with_runs


def cheaper_equivalents(listing: DataFrame, runs: DataFrame, pattern: str) -> DataFrame:
    """Offers with a cheaper equivalent that day, and the cheapest one.

    Offers are equivalent when their names without brands, their base units and
    their dates are equal; ``pattern`` matches the brands.  A window holds the
    offers of one kind on one day, which a day's range of products bounds.
    """
    rows = product_key_columns(with_runs(normalized_unit_price(listing), runs))
    offer = ["snapshot_date", *PRODUCT, "base_unit"]
    offers = (rows.where(F.col("unit_price").isNotNull() & ~is_blank_name(F.col("product_name")))
              .groupBy(*offer).agg(F.round(F.min("unit_price"), 6).alias("unit_price"))
              .withColumn("kind", F.lower(clean_name(F.col("name"), pattern)))
              .where("unit_price > 0 and kind != ''"))
    best = F.min(F.struct("unit_price", *PRODUCT)).over(
        Window.partitionBy("snapshot_date", "kind", "base_unit"))
    return (offers.withColumn("best", best).where("unit_price > best.unit_price")
            .select("snapshot_date", *PRODUCT, "kind", "base_unit", "unit_price",
                    *(F.col(f"best.{c}").alias(f"best_{c}") for c in (*PRODUCT, "unit_price")),
                    ((F.col("unit_price") - F.col("best.unit_price")) / F.col("unit_price") * 100)
                    .alias("saving_pct")))


def price_followers(daily: DataFrame, days: int = 28) -> DataFrame:
    """How often and how soon one retailer's price moves follow another's.

    A move counts for every other retailer that prices the same product within
    ``days`` days after it.  Moves meet prices in periods of that length, two
    for each move, so a product's whole history is never paired with itself.
    """
    last = F.lag("price").over(Window.partitionBy(*PRODUCT).orderBy("snapshot_date"))
    day = F.unix_date("snapshot_date")
    priced = daily.select(
        *PRODUCT, F.lower("name").alias("same_name"), F.lower("pack").alias("same_pack"),
        day.alias("day"), F.floor(day / days).alias("period"),
        F.when(F.col("price") > last, "rise").when(F.col("price") < last, "cut").alias("direction"))
    moves = (priced.where("direction is not null")
             .withColumn("period", F.explode(F.array("period", F.col("period") + 1))))
    later = priced.select("same_name", "same_pack", "period", F.col("retailer").alias("follower"),
                          F.col("day").alias("later_day"), F.col("direction").alias("later_direction"))
    lag = F.col("later_day") - F.col("day")
    counted = (moves.join(later, ["same_name", "same_pack", "period"])
               .where((F.col("retailer") != F.col("follower")) & lag.between(1, days))
               .groupBy(*PRODUCT, "day", "direction", "follower")
               .agg(F.min(F.when(F.col("direction") == F.col("later_direction"), lag)).alias("lag")))
    return (counted.groupBy(F.col("retailer").alias("leader"), "follower", "direction")
            .agg(F.count("*").alias("moves"), F.count("lag").alias("followed"),
                 F.median("lag").alias("median_lag"))
            .select("leader", "follower", "direction", "moves", "followed",
                    (F.col("followed") / F.col("moves")).alias("share"), "median_lag"))
