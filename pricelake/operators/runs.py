"""Jobs over scraper runs: summaries, health, sink paths and category lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORTED_FORMATS = ("csv", "parquet")


def run_summary(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows written and categories requested (and left empty) per run."""
    per_cat = listing.groupBy("run_id", "category").agg(F.count("*").alias("rows"))
    products = per_cat.groupBy("run_id").agg(F.sum("rows").alias("products"))
    requested = runs.select("run_id", F.explode(F.array_distinct("categories")).alias("category"))
    empty = (requested.join(per_cat, ["run_id", "category"], "left_anti")
             .groupBy("run_id").agg(F.count("*").alias("categories_empty")))
    return (runs.select("run_id", "retailer", "snapshot_date",
                        F.size("categories").cast("int").alias("categories_requested"))
            .join(products, "run_id", "left").join(empty, "run_id", "left")
            .select("run_id", "retailer", "snapshot_date",
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                    "categories_requested",
                    F.coalesce("categories_empty", F.lit(0)).cast("int")
                    .alias("categories_empty")))


def run_health(runs: DataFrame) -> DataFrame:
    """Runs, crashes, reruns and durations per retailer and month."""
    minutes = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 60e6
    return (runs.withColumn("month", F.trunc("snapshot_date", "month"))
            .withColumn("minutes", minutes)
            .groupBy("retailer", "month")
            .agg(F.count("*").alias("runs"),
                 F.count_if(F.col("finished_at").isNull()).alias("crashed"),
                 (F.count("*") - F.count_distinct("snapshot_date")).alias("reruns"),
                 F.median("minutes").alias("median_minutes"),
                 F.max("minutes").alias("max_minutes")))


def snapshot_file_name(prefix: Column, snapshot_date: Column, fmt: Column) -> Column:
    """``prefix_YYYYMMDD.fmt``."""
    return F.concat(prefix, F.lit("_"), F.date_format(snapshot_date, "yyyyMMdd"),
                    F.lit("."), fmt)


def snapshot_path(prefix: Column, snapshot_date: Column, file_format: Column,
                  folder: Column) -> Column:
    """Where a run's dated snapshot goes; NULL for an unsupported format.

    The folder loses all leading and trailing slashes; with no folder the
    path is the file name alone.
    """
    fmt = F.lower(file_format)
    name = snapshot_file_name(prefix, snapshot_date, fmt)
    stripped = F.regexp_replace(folder, "^/+|/+$", "")
    path = F.when(folder.isNull() | (folder == ""), name).otherwise(
        F.concat(stripped, F.lit("/"), name))
    return F.when(fmt.isin(*SUPPORTED_FORMATS), path)


def snapshot_paths(runs: DataFrame) -> DataFrame:
    """Each run's snapshot path, or the error an unsupported format raises."""
    path = snapshot_path(F.col("file_prefix"), F.col("snapshot_date"),
                         F.col("file_format"), F.col("folder"))
    return runs.select("run_id", path.alias("path"),
                       F.when(path.isNull(), F.lit("unsupported format")).alias("error"))


def untracked_categories(tracked: DataFrame, runs: DataFrame, listing: DataFrame,
                         pages: DataFrame) -> DataFrame:
    """Which (retailer, category) pairs each source knows about."""
    def flagged(df, flag, enabled=None):
        return df.select("retailer", "category",
                         *[F.lit(f == flag).alias(f) for f in
                           ("tracked", "requested", "in_rows", "in_pages")],
                         (enabled if enabled is not None
                          else F.lit(None).cast("boolean")).alias("enabled"))

    sources = [
        flagged(tracked, "tracked", F.col("enabled")),
        flagged(runs.select("retailer", F.explode("categories").alias("category")),
                "requested"),
        flagged(listing.select("run_id", "category").distinct()
                .join(runs.select("run_id", "retailer"), "run_id")
                .select("retailer", "category"), "in_rows"),
        flagged(pages.select("retailer", "category"), "in_pages"),
    ]
    union = sources[0]
    for df in sources[1:]:
        union = union.unionByName(df)
    return (union.groupBy("retailer", "category")
            .agg(*[F.max(c).alias(c) for c in ("tracked", "requested", "in_rows", "in_pages")],
                 F.max("enabled").alias("enabled"))
            .select("retailer", "category", "tracked", "enabled", "requested",
                    "in_rows", "in_pages"))
