"""Stored price history kept current by merging new daily prices.

The observation store keeps one row per product and date (a later merge of
the same date replaces it).  Derived tables, price validity intervals and
the product dimension, are worked out anew for the products a merge brought,
so a late date splits or joins intervals correctly and a replayed batch changes
nothing.  A merge writes only the rows of its own products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.operators.prices import PRODUCT
from pricelake.sinks.versions import DEFAULT_BUCKETS, VersionedTable

OBS_KEY = [*PRODUCT, "snapshot_date"]


def price_intervals(daily: DataFrame) -> DataFrame:
    """Runs of equal consecutive prices per product as validity intervals."""
    w = Window.partitionBy(*PRODUCT).orderBy("snapshot_date")
    prev = F.lag("price").over(w)
    runs = (daily.withColumn("starts", (prev.isNull() | (prev != F.col("price"))).cast("int"))
            .withColumn("run_no", F.sum("starts").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    intervals = (runs.groupBy(*PRODUCT, "run_no")
                 .agg(F.min("snapshot_date").alias("valid_from"),
                      F.max("snapshot_date").alias("last_seen"),
                      F.min("price").alias("price")))
    nxt = Window.partitionBy(*PRODUCT).orderBy("valid_from")
    return (intervals.withColumn("valid_to", F.lead("valid_from").over(nxt))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*PRODUCT, "valid_from", "price", "last_seen", "valid_to", "is_current"))


def product_dimension(daily: DataFrame) -> DataFrame:
    """First and last seen, days listed and latest price and category."""
    return (daily.groupBy(*PRODUCT)
            .agg(F.min("snapshot_date").alias("first_seen"),
                 F.max("snapshot_date").alias("last_seen"),
                 F.count_distinct("snapshot_date").alias("days_listed"),
                 F.max_by("price", "snapshot_date").alias("last_price"),
                 F.max_by("category", "snapshot_date").alias("last_category")))


DERIVED = {"price_history": price_intervals, "product_dimension": product_dimension}


def table(spark: SparkSession, root: str, name: str, buckets: int = DEFAULT_BUCKETS) -> VersionedTable:
    """The stored table ``name`` of the history under ``root``."""
    entity = tuple(OBS_KEY) if name == "observations" else PRODUCT
    return VersionedTable(spark, f"{root}/{name}", entity, PRODUCT, buckets)


def merge_daily(spark: SparkSession, root: str, daily: DataFrame,
                buckets: int = DEFAULT_BUCKETS,
                build: tuple[str, ...] = ("price_history", "product_dimension")) -> int:
    """Merge daily prices into the store and renew the derived tables.

    ``root`` holds ``observations`` and the derived tables named in ``build``
    (``price_history``, ``product_dimension``).  Returns the new version.
    """
    observed = table(spark, root, "observations", buckets)
    version = observed.write(daily.select(*OBS_KEY, "category", "price"))
    products = observed.version(version).select(*PRODUCT).distinct()
    touched = [r[0] for r in products.select(observed.bucket()).distinct().collect()]
    past = observed.read(touched).join(products, list(PRODUCT), "left_semi")
    for name in build:
        table(spark, root, name, buckets).write(DERIVED[name](past), version=version)
    return version


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return table(spark, root, name).read()
