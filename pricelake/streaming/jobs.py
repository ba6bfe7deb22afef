"""Incremental jobs: file streams in, exactly-once results out.

Every job reads a folder of Parquet files as a stream with an explicit
schema and keeps a checkpoint, so a stopped job resumes where it left off.
Sinks are made replay-safe in ``foreachBatch``: what a micro-batch stores is
written under its own ``batch_id`` partition with a dynamic overwrite, so a
batch replayed after a crash replaces its own output instead of adding to
it.  Results that depend on rows from earlier batches (a late observation
changes earlier price changes, a recapture changes a page count) are
recomputed for the keys the batch touched, from everything stored so far,
and swapped in per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from pricelake.functions.cleaning import clean_columns
from pricelake.operators import extract, prices
from pricelake.operators.refresh import clean_page_products
from pricelake.sinks import lake
from pricelake.sinks.versions import DEFAULT_BUCKETS, VersionedTable


def file_stream(spark: SparkSession, folder: str, schema: StructType,
                max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder``, which may be a glob pattern."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stored rows with the columns of ``schema``; none if no batch has written any."""
    stored = read_if_exists(spark, path)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.to(spark.createDataFrame([], schema).schema)


def _write_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace the given partitions of ``path`` with the rows of ``df``.

    Rebalancing on the partition columns first gives each partition a few
    well-sized files rather than one file per writing task.
    """
    (df.hint("rebalance", *partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))


def _lake_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per lake partition; none if no batch has written the lake yet."""
    if read_if_exists(spark, path) is None:
        return spark.createDataFrame([], "retailer string, snapshot_date date, row_count long")
    return lake.partition_counts(lake.read_lake(spark, path))


def _month() -> Column:
    """Month of the snapshot date: the unit internal stores are partitioned by,
    so they hold a few dozen folders per retailer rather than one per day."""
    return F.trunc("snapshot_date", "month")


def _touched(df: DataFrame, cols: list[str]) -> list[tuple]:
    """Distinct partition keys of one micro-batch (bounded by the batch)."""
    return [tuple(r) for r in df.select(*cols).distinct().collect()]


def _where_keys(df: DataFrame, cols: list[str], keys: list[tuple]) -> DataFrame:
    """Rows whose partition columns equal one of ``keys`` (pruned by folder)."""
    joined = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    return df.where(joined.isin(["|".join(str(v) for v in key) for key in keys]))


# -- price changes ---------------------------------------------------------

def price_changes_stream(spark: SparkSession, listing_stream: DataFrame, runs: DataFrame,
                         root: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keep ``root/changes`` equal to the batch price changes of all rows seen.

    Each batch is reduced to one row per product, date and run (lowest
    price, smallest category) and stored as a version of its own.  Only the
    products it brought are worked out again, from all their observations:
    daily prices with the latest-run rule, then changes.
    """
    product = prices.PRODUCT
    observed = VersionedTable(spark, f"{root}/observations", (*product, "snapshot_date", "run_id"),
                              product, buckets)
    sink = VersionedTable(spark, f"{root}/changes", product, product, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_run = (prices.priced_rows(batch, runs)
                   .groupBy(*product, "snapshot_date", "run_id", "started_at")
                   .agg(F.min("price").alias("price"), F.min("category").alias("category")))
        observed.write(per_run, version=batch_id)
        products = observed.version(batch_id).select(*product).distinct()
        touched = [r[0] for r in products.select(observed.bucket()).distinct().collect()]
        # A run's rows may come in several batches, so all versions count.
        daily = (observed.all_versions(touched).join(products, list(product), "left_semi")
                 .groupBy(*product, "snapshot_date")
                 .agg(F.min(prices.latest_run_first(F.col("price"))).alias("p"),
                      F.min(prices.latest_run_first(F.col("category"))).alias("c"))
                 .select(*product, "snapshot_date", F.col("c.v").alias("category"),
                         F.col("p.v").alias("price")))
        changes = prices.price_changes(daily)
        unchanged = products.join(changes.select(*product).distinct(), list(product), "left_anti")
        sink.write(changes, gone=unchanged, version=batch_id)

    run_to_end(listing_stream, handle, f"{root}/_checkpoint")
    out = sink.read()
    if out is None:
        nothing = spark.createDataFrame([], listing_stream.schema)
        return prices.price_changes(prices.daily_prices(nothing, runs))
    return out


# -- cleaned listing rows into the lake -------------------------------------

def clean_products_stream(spark: SparkSession, listing_stream: DataFrame, runs: DataFrame,
                          pattern: str, root: str) -> DataFrame:
    """Append cleaned rows to ``root/lake`` exactly once; rejects aside.

    Rows land in (retailer, snapshot_date, batch_id) partitions, so replaying
    a batch overwrites only its own files.  Returns row counts per lake
    partition.
    """
    lake_path, rejects = f"{root}/lake", f"{root}/rejects"
    run_cols = runs.select("run_id", "retailer", "snapshot_date",
                           F.lit(True).alias("_has_run"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        placed = (clean_columns(batch, pattern).join(run_cols, "run_id", "left")
                  .withColumn("batch_id", F.lit(batch_id)))
        cols = ["run_id", "category", "page", "position", "product_name", "price", "weight",
                "unit", "price_per_unit", "loaded_at"]
        good = placed.where(F.col("_has_run").isNotNull()).select(
            "retailer", "snapshot_date", "batch_id", *cols)
        _write_batch(good, lake_path, ["retailer", "snapshot_date", "batch_id"])
        bad = placed.where(F.col("_has_run").isNull()).select("batch_id", *cols)
        _write_batch(bad, rejects, ["batch_id"])

    run_to_end(listing_stream, handle, f"{root}/_checkpoint")
    return _lake_counts(spark, lake_path)


def read_stream_lake(spark: SparkSession, path: str) -> DataFrame:
    """The streamed lake without its batch sub-partitions."""
    return lake.read_lake(spark, path).drop("batch_id")


# -- pages into the lake ------------------------------------------------------

def ingest_pages_stream(spark: SparkSession, page_stream: DataFrame, tracked: DataFrame,
                        pattern: str, root: str) -> DataFrame:
    """Keep ``root/lake`` equal to a batch run over all pages seen so far.

    Each batch parses its pages once (tracked categories only), stores the
    parsed records under (retailer, month, batch_id), then recomputes the
    (retailer, date) partitions it touched from all parsed pages stored for
    them and replaces those lake partitions.
    """
    parsed_path, lake_path = f"{root}/parsed", f"{root}/lake"
    enabled = tracked.where(F.col("enabled")).select("retailer", "category").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        chosen = batch.join(F.broadcast(enabled), ["retailer", "category"], "left_semi")
        parsed = (extract.parse_pages(chosen).withColumn("month", _month())
                  .withColumn("batch_id", F.lit(batch_id)))
        _write_batch(parsed, parsed_path, ["retailer", "month", "batch_id"])
        keys = _touched(chosen, ["retailer", "snapshot_date"])
        if not keys:
            return
        months = sorted({(r, d.replace(day=1)) for r, d in keys})
        stored = (_where_keys(spark.read.parquet(parsed_path), ["retailer", "month"], months)
                  .transform(lambda df: _where_keys(df, ["retailer", "snapshot_date"], keys))
                  .drop("batch_id", "month"))
        counted = extract.with_latest_and_count(stored)
        rows = clean_page_products(
            extract.explode_products(extract.readable_pages(counted)
                                     .where(F.col("error").isNull())), pattern)
        # Every touched partition is replaced, even when it is now empty.
        _write_batch(rows, lake_path, ["retailer", "snapshot_date"])
        lake.empty_partitions(stored, rows, lake_path)

    run_to_end(page_stream, handle, f"{root}/_checkpoint")
    return _lake_counts(spark, lake_path)


# -- capture monitor ------------------------------------------------------------

def capture_monitor_stream(spark: SparkSession, page_stream: DataFrame, root: str) -> DataFrame:
    """Per retailer and date: captures, distinct pages, failed, late, last fetch.

    Batches store compact capture records (no HTML) under their batch id,
    partitioned by retailer and month; the months a batch touched are
    recounted from all stored records and replaced in the sink, so late
    captures of old dates update those dates.
    """
    store, sink = f"{root}/captures", f"{root}/monitor"

    def handle(batch: DataFrame, batch_id: int) -> None:
        compact = batch.select(
            "retailer", "snapshot_date", "category", "page", "fetched_at",
            (F.col("html").isNull() | (F.col("html") == "")).alias("failed"),
            (F.to_date("fetched_at") > F.col("snapshot_date")).alias("late"),
            _month().alias("month"), F.lit(batch_id).alias("batch_id"))
        _write_batch(compact, store, ["retailer", "month", "batch_id"])
        keys = _touched(compact, ["retailer", "month"])
        if not keys:
            return
        stored = _where_keys(spark.read.parquet(store), ["retailer", "month"], keys)
        counts = (stored.groupBy("retailer", "month", "snapshot_date")
                  .agg(F.count("*").alias("captures"),
                       F.count_distinct("category", "page").alias("pages"),
                       F.count_if("failed").alias("failed"),
                       F.count_if("late").alias("late"),
                       F.max("fetched_at").alias("last_fetched")))
        _write_batch(counts, sink, ["retailer", "month"])

    run_to_end(page_stream, handle, f"{root}/_checkpoint")
    return _read_sink(spark, sink, "retailer string, snapshot_date date, captures long, pages long, "
                                   "failed long, late long, last_fetched timestamp")


# -- windowed counts with a watermark -------------------------------------------

def category_counts_stream(spark: SparkSession, listing_stream: DataFrame, root: str,
                           lateness: str = "36500 days") -> DataFrame:
    """Rows per category in one-day windows of load time, late rows included.

    A streaming aggregation with a watermark keeps window state until no
    more rows can arrive for it; every batch's updated windows are stored
    under the batch id, and the result keeps each window's latest value.
    """
    sink = f"{root}/updates"
    counts = (listing_stream.withWatermark("loaded_at", lateness)
              .groupBy(F.window("loaded_at", "1 day").alias("w"), "category")
              .agg(F.count("*").alias("row_count")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), "category",
                            "row_count", F.lit(batch_id).alias("batch_id"))
        _write_batch(rows, sink, ["batch_id"])

    query = (counts.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    updates = _read_sink(spark, sink, "window_start timestamp, category string, row_count long, batch_id long")
    latest = F.max_by(F.col("row_count"), F.col("batch_id"))
    return (updates.groupBy("window_start", "category").agg(latest.alias("row_count"))
            .select("window_start", "category", F.col("row_count").cast("bigint")))

