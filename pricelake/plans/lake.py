"""Jobs that write: the lake, dated snapshots, exports and raw loads.

Output folders are passed in; when they are not, each run writes under a
fresh folder of the shared root (``spark.checkpoint.dir``).  The returned
DataFrames describe what was written and are read back from storage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions import brands, cleaning
from pricelake.operators import captures, extract, history, listings, prices, refresh
from pricelake.operators.runs import snapshot_path
from pricelake.session import new_work_dir
from pricelake.sinks import lake, snapshots
from pricelake.sinks.versions import VersionedTable
from pricelake.sources import tables


LAKE_COLUMNS = ("retailer", "snapshot_date", "run_id", "category", "page", "position", "product_name",
                "price", "weight", "unit", "price_per_unit", "loaded_at")


def _pattern(spark: SparkSession, base: str) -> str:
    return brands.brand_pattern(tables.brand_list(spark, base))


def write_partitioned_lake(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Store cleaned listing rows partitioned by retailer and snapshot date."""
    path = path or new_work_dir(spark, "lake")
    clean = listings.clean_products(tables.listing_rows(spark, base), _pattern(spark, base))
    return lake.write_listing_lake(clean, tables.scrape_runs(spark, base), path)


def query_lake(spark: SparkSession, base: str, retailer: str = "aldi",
               date_from: str = "2024-01-01", date_to: str = "2025-12-31",
               path: str | None = None) -> DataFrame:
    """SQL over the lake: one retailer's rows between two dates."""
    if path is None:
        path = new_work_dir(spark, "lake")
        write_partitioned_lake(spark, base, path)
    return lake.query_lake(spark, path, retailer, date_from, date_to).select(*LAKE_COLUMNS)


def product_lookup(spark: SparkSession, base: str, names: list[str] | None = None,
                   path: str | None = None) -> DataFrame:
    """All lake rows of a few named products, without reading the whole lake.

    Names are cleaned like product names and compared without letter case; by
    default they are those of the staples basket.
    """
    if path is None:
        path = new_work_dir(spark, "lake")
        write_partitioned_lake(spark, base, path)
    wanted = (tables.staples_basket(spark, base).select("product_name") if names is None
              else spark.createDataFrame([(n,) for n in names], "product_name string"))
    keys = wanted.select(F.lower(cleaning.clean_name(F.col("product_name"), _pattern(spark, base))).alias("key"))
    found = sorted(r["key"] for r in keys.where("key != ''").distinct().collect())
    return lake.product_lookup(spark, path, found).select(*LAKE_COLUMNS)


def compact_lake(spark: SparkSession, base: str, path: str | None = None,
                 target_bytes: int = lake.DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrite each lake partition into fewer, larger files."""
    if path is None:
        path = new_work_dir(spark, "lake")
        write_partitioned_lake(spark, base, path)
    return lake.compact_lake(spark, path, target_bytes)


def withdraw_runs(spark: SparkSession, base: str, run_ids: list[int] | None = None,
                  root: str | None = None) -> DataFrame:
    """Take faulty scraper runs back and report every daily price that changes.

    ``root`` holds the lake, the stored daily prices and the runs withdrawn so
    far; what is missing is built first.  Afterwards lake and prices are as if
    the runs had written nothing, whether they are withdrawn together or one by
    one.  By default runs that crashed or were started by hand are withdrawn.
    """
    root = root or new_work_dir(spark, "withdraw")
    listing, runs = tables.listing_rows(spark, base), tables.scrape_runs(spark, base)
    observed = history.table(spark, root, "observations")
    withdrawn = VersionedTable(spark, f"{root}/withdrawn", ("run_id",), ("run_id",))
    if observed.read() is None:
        write_partitioned_lake(spark, base, f"{root}/lake")
        observed.write(prices.daily_prices(listing, runs).select(*history.OBS_KEY, "category", "price"))
        withdrawn.write(runs.select("run_id").limit(0))
    faulty = (F.col("finished_at").isNull() | (F.col("launched_by") == "manual") if run_ids is None
              else F.col("run_id").isin(run_ids))
    earlier = withdrawn.read()
    new = withdrawn.version(withdrawn.write(
        runs.where(faulty).select("run_id").distinct().join(earlier, "run_id", "left_anti")))

    day = ["retailer", "snapshot_date"]
    days = runs.join(new, "run_id", "left_semi").select(*day).distinct()
    remaining = runs.join(days, day, "left_semi").join(withdrawn.read(), "run_id", "left_anti")
    before = observed.read().join(days, day, "left_semi").withColumnsRenamed(
        {"price": "old_price", "category": "old_category"})
    after = prices.daily_prices(listing, remaining).withColumnsRenamed(
        {"price": "new_price", "category": "new_category"})
    same = F.col("old_price").eqNullSafe(F.col("new_price")) & F.col("old_category").eqNullSafe(F.col("new_category"))
    path = new_work_dir(spark, "changed-prices")
    (before.join(after, history.OBS_KEY, "full").where(~same)
     .select(*history.OBS_KEY, "old_price", "new_price", "old_category", "new_category")
     .write.mode("overwrite").parquet(path))
    changed = spark.read.parquet(path)
    observed.write(changed.where("new_price is not null").select(
        *history.OBS_KEY, F.col("new_category").alias("category"), F.col("new_price").alias("price")),
        gone=changed.where("new_price is null"))
    lake.remove_runs(spark, f"{root}/lake", new)
    return changed


def load_raw_listings(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Append valid raw rows by retailer and date; quarantine the rest."""
    root = root or new_work_dir(spark, "raw")
    return lake.raw_load(tables.listing_rows(spark, base), tables.scrape_runs(spark, base),
                         f"{root}/listings", f"{root}/quarantine")


def export_run_snapshots(spark: SparkSession, base: str, runs: DataFrame,
                         root: str) -> DataFrame:
    """Write the dated snapshot of every given run; return the rows written.

    All runs' pages are parsed in one job and all files of a format are written
    in one more.  Of runs sharing a path only the latest (by
    started_at, then run_id) is written, as a later run replaces an earlier
    one's file.  An unsupported format anywhere fails before anything is
    written.
    """
    for row in runs.select("file_format").distinct().collect():
        snapshots.check_format(row["file_format"])
    with_path = runs.withColumn("path", snapshot_path(
        F.col("file_prefix"), F.col("snapshot_date"), F.col("file_format"), F.col("folder")))
    latest = with_path.groupBy("path").agg(
        F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
    resolved = with_path.join(latest, ["path", "run_id"], "left_semi")
    formats = {r["path"]: r["file_format"] for r in resolved.select("path", "file_format").collect()}
    requested = resolved.select("run_id", "path", "retailer", "snapshot_date",
                                F.explode(F.array_distinct("categories")).alias("category"))
    pages = tables.page_snapshots(spark, base).join(
        requested.select("retailer", "snapshot_date", "category").distinct(),
        ["retailer", "snapshot_date", "category"], "left_semi")
    rows = (requested.join(extract.extract_products(pages),
                           ["retailer", "snapshot_date", "category"])
            .persist(StorageLevel.MEMORY_AND_DISK))
    snapshots.write_files(rows.withColumnRenamed("path", "_path"), formats, root.rstrip("/"),
                          order=["category", "page", "position"])
    return rows.select("run_id", "path", "category", "page", "position", "product_name",
                       "price", "weight")


def dated_snapshot_export(spark: SparkSession, base: str, run_id: int | None = None,
                          root: str | None = None) -> DataFrame:
    """Extract one run's categories for its date and write the dated file.

    Without ``run_id`` the earliest run with a supported format whose date
    has captured pages is exported.  An unsupported format fails before
    anything is written.
    """
    runs = tables.scrape_runs(spark, base)
    if run_id is None:
        captured = tables.page_snapshots(spark, base).select("retailer", "snapshot_date").distinct()
        run_id = (runs.where(F.lower("file_format").isin("csv", "parquet"))
                  .join(captured, ["retailer", "snapshot_date"], "left_semi")
                  .agg(F.min("run_id")).first()[0])
    root = root or new_work_dir(spark, "snapshots")
    chosen = runs.where(F.col("run_id") == run_id)
    return export_run_snapshots(spark, base, chosen, root).drop("run_id")


def _csv_export(pages: DataFrame, tracked: DataFrame, path: str, folders: list[str]) -> DataFrame:
    """Write one CSV per retailer and date in one job; report what each holds.

    ``folders`` are the columns that name the folders below ``path``.
    """
    key, fields = ["retailer", "snapshot_date"], ["product_name", "price", "weight", "category"]
    rows = extract.extract_products(extract.tracked_pages(pages, tracked)).persist(
        StorageLevel.MEMORY_AND_DISK)
    (rows.repartition(*key).sortWithinPartitions(*key, "page", "position")
     .select(*fields, *folders)
     .write.mode("overwrite").options(**snapshots.CSV_WRITE_OPTIONS)
     .partitionBy(*folders).csv(path))
    requested = tracked.where(F.col("enabled")).groupBy("retailer").agg(
        F.count_distinct("category").alias("categories"))
    counts = rows.groupBy(*key).agg(F.count("*").alias("products"))
    report = (pages.select(*key).distinct().join(counts, key, "left")
              .join(F.broadcast(requested), "retailer", "left")
              .select(*key, F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                      F.coalesce("categories", F.lit(0)).cast("int").alias("categories"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    # A captured date without products still gets its CSV, header only.
    header_only = rows.select(*fields).limit(0)
    for row in report.where(F.col("products") == 0).select(*folders).collect():
        (header_only.repartition(1).write.mode("overwrite")
         .options(**snapshots.CSV_WRITE_OPTIONS)
         .csv("/".join([path, *(f"{name}={row[name]}" for name in folders)])))
    return report


def retailer_csv_export(spark: SparkSession, base: str, retailer: str = "tesco",
                        root: str | None = None) -> DataFrame:
    """One CSV per snapshot date of all a retailer's tracked categories."""
    root = (root or new_work_dir(spark, "exports")).rstrip("/")
    pages = tables.page_snapshots(spark, base).where(F.col("retailer") == retailer)
    tracked = tables.tracked_categories(spark, base).where(F.col("retailer") == retailer)
    return _csv_export(pages, tracked, f"{root}/{retailer}", ["snapshot_date"])


def export_csv(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One CSV per retailer and snapshot date of all tracked categories."""
    root = (root or new_work_dir(spark, "exports")).rstrip("/")
    return _csv_export(tables.page_snapshots(spark, base), tables.tracked_categories(spark, base),
                       root, ["retailer", "snapshot_date"])


def _refresh(spark: SparkSession, base: str, pages: DataFrame, path: str):
    counted = refresh.counted_tracked_pages(
        pages, tables.tracked_categories(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    rows = refresh.refresh_rows(counted, _pattern(spark, base))
    # Every (retailer, date) with a tracked capture is replaced, even when it
    # now yields no rows.
    written = lake.write_partitions(rows, path)
    lake.empty_partitions(counted, rows, path)
    captures.rejects_table(spark, path).deliver(
        captures.failed_pages(counted), covered=counted.select("retailer", "snapshot_date"))
    return counted, rows, written


def daily_refresh(spark: SparkSession, base: str, snapshot_date: str | None = None,
                  path: str | None = None) -> DataFrame:
    """Extract, clean and store one snapshot date; report per retailer.

    Without a date the latest captured date is refreshed.
    """
    path = path or new_work_dir(spark, "page-lake")
    pages = tables.page_snapshots(spark, base)
    if snapshot_date is None:
        snapshot_date = pages.agg(F.max("snapshot_date")).first()[0]
    day = pages.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    counted, rows, _ = _refresh(spark, base, day, path)
    written = lake.read_lake(spark, path, rows.schema).where(
        F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    return refresh.refresh_report(counted, tables.tracked_categories(spark, base), written)


def backfill_snapshots(spark: SparkSession, base: str, date_from: str = "2024-01-01",
                       date_to: str = "2025-12-31", path: str | None = None) -> DataFrame:
    """Rebuild the lake partitions of a date range from stored pages."""
    path = path or new_work_dir(spark, "page-lake")
    pages = tables.page_snapshots(spark, base).where(
        F.col("snapshot_date").between(F.lit(date_from).cast("date"),
                                       F.lit(date_to).cast("date")))
    _, _, written = _refresh(spark, base, pages, path)
    return written
