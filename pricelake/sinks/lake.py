"""The snapshot lake: Parquet partitioned by retailer and snapshot date.

Writes use dynamic partition overwrite, so a write replaces exactly the
partitions present in its input and a rerun of the same input leaves the
same lake.  Reads filter on the partition columns, which Spark turns into
partition pruning (only matching folders are listed and read).
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.text import is_blank_name
from pricelake.session import new_work_dir

PARTITIONS = ("retailer", "snapshot_date")
DEFAULT_TARGET_BYTES = 128 * 1024 * 1024

# Lower-cased product name.  Files are sorted by it and carry a Bloom filter and
# small pages, so looking a product up skips most files and most of the others.
LOOKUP_KEY = "name_key"
LOOKUP_OPTIONS = {
    f"parquet.bloom.filter.enabled#{LOOKUP_KEY}": "true",
    f"parquet.bloom.filter.expected.ndv#{LOOKUP_KEY}": "10000",
    "parquet.page.row.count.limit": "500",
}


def partition_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*PARTITIONS).agg(F.count("*").alias("row_count"))


def _sorted_for_lookup(writer_input: DataFrame) -> DataFrame:
    """Rows in partition order and, where they have a ``name_key``, sorted by it."""
    names = [LOOKUP_KEY] if LOOKUP_KEY in writer_input.columns else []
    return writer_input.sortWithinPartitions(*PARTITIONS, *names)


def write_partitions(df: DataFrame, path: str) -> DataFrame:
    """Replace the lake partitions present in ``df``; return their row counts.

    The counts are read back from the lake after the write (Parquet footers
    carry row counts), from the partitions this input touched and no others.
    """
    # Rebalancing on the partition columns lets adaptive execution merge
    # small partitions and split large ones, so each lake partition gets a
    # few well-sized files instead of one small file per writing task.
    (_sorted_for_lookup(df.hint("rebalance", *PARTITIONS)).write.mode("overwrite").options(**LOOKUP_OPTIONS)
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(path))
    touched = [f"{r[0]}|{r[1]}" for r in df.select(*PARTITIONS).distinct().collect()]
    folder = F.concat_ws("|", "retailer", F.col("snapshot_date").cast("string"))
    return partition_counts(read_lake(df.sparkSession, path, df.schema).where(folder.isin(touched)))


def read_lake(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The lake as a DataFrame; partition columns come from folder names.

    With ``schema`` (the written rows' schema) an empty lake reads as an
    empty table instead of failing schema inference.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).withColumn("snapshot_date", F.col("snapshot_date").cast("date"))


def empty_partitions(keys: DataFrame, rows: DataFrame, path: str) -> None:
    """Overwrite with no rows the lake partitions in ``keys`` that ``rows`` lacks.

    A dynamic overwrite only replaces partitions that receive rows, so a
    recomputed date that now yields none would keep its old ones.  Only
    partitions that still hold rows are written, one small job for each.
    """
    spark, on = rows.sparkSession, list(PARTITIONS)
    gone = keys.select(*on).distinct().join(rows.select(*on).distinct(), on, "left_anti")
    stale = (read_lake(spark, path, rows.schema)
             .select(*on, F.col("_metadata.file_path").alias("file"))
             .join(gone, on, "left_semi").groupBy(*on).agg(F.min("file").alias("file")))
    nothing = spark.createDataFrame([], rows.drop(*on).schema)
    for row in stale.collect():
        nothing.write.mode("overwrite").parquet(unquote(row["file"].rpartition("/")[0]))


def listing_lake_rows(clean: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with their run's retailer and date, rows whose run is unknown)."""
    placed = clean.join(runs.select("run_id", "retailer", "snapshot_date",
                                    F.lit(True).alias("_has_run")), "run_id", "left")
    has_run = F.col("_has_run").isNotNull()
    cols = ["retailer", "snapshot_date", *clean.columns]
    return (placed.where(has_run).select(*cols),
            placed.where(~has_run).select(*clean.columns))


def write_listing_lake(clean: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Store cleaned listing rows by their run's retailer and date.

    Rows whose run is unknown are set aside under ``_rejects`` (ignored by
    lake readers, replaced on each write).
    """
    rows, rejects = listing_lake_rows(clean, runs)
    rejects.write.mode("overwrite").parquet(f"{path}/_rejects")
    return write_partitions(rows.withColumn(LOOKUP_KEY, F.lower("product_name")), path)


def product_lookup(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Lake rows of the products with these lower-cased names, at any retailer and date.

    The names are compared one by one, not as a list, so that Parquet can ask
    each file's Bloom filter and page index for them.
    """
    same = reduce(or_, (F.col(LOOKUP_KEY) == name for name in names), F.lit(False))
    return read_lake(spark, path).where(same).drop(LOOKUP_KEY)


def remove_runs(spark: SparkSession, path: str, runs: DataFrame) -> None:
    """Take the rows of some runs (``run_id``) out of the lake.

    Only partitions that hold such rows are rewritten, from a copy of the rows
    that stay; one that keeps none reads as empty.
    """
    on, rows = list(PARTITIONS), read_lake(spark, path)
    hit = rows.join(runs.select("run_id"), "run_id", "left_semi").select(*on).distinct()
    stage = new_work_dir(spark, "lake-rows")
    (rows.join(hit, on, "left_semi").join(runs.select("run_id"), "run_id", "left_anti").select(*rows.columns)
     .write.mode("overwrite").parquet(f"{stage}/kept"))
    hit.write.mode("overwrite").parquet(f"{stage}/hit")
    kept = spark.read.parquet(f"{stage}/kept")
    write_partitions(kept, path)
    empty_partitions(spark.read.parquet(f"{stage}/hit"), kept, path)
    _remove_tree(spark, stage)


def query_lake(spark: SparkSession, path: str, retailer: str, date_from: str,
               date_to: str, view: str = "snapshot_lake") -> DataFrame:
    """Rows of one retailer between two dates (inclusive), through SQL."""
    read_lake(spark, path).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT * FROM {view} WHERE retailer = :retailer "
        "AND snapshot_date BETWEEN CAST(:date_from AS DATE) AND CAST(:date_to AS DATE)",
        args={"retailer": retailer, "date_from": date_from, "date_to": date_to})


def compact_lake(spark: SparkSession, path: str,
                 target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrite every partition into ceil(size / target) files, rows unchanged.

    Partition sizes come from the file metadata Spark exposes per row, summed
    by a distributed aggregation.  Rows are written to a staging folder with
    one shuffle slot per output file, then swapped in with a dynamic
    partition overwrite; the staging folder is removed afterwards.
    """
    lake = read_lake(spark, path)
    files = (lake.select(*PARTITIONS, F.col("_metadata.file_path").alias("f"),
                         F.col("_metadata.file_size").alias("size")).distinct())
    plan = (files.groupBy(*PARTITIONS).agg(F.sum("size").alias("bytes"))
            .withColumn("n_files", F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes))))
    before = partition_counts(lake).persist(StorageLevel.MEMORY_AND_DISK)
    before.count()
    # One row per lake partition: a small table, so one ordered window over
    # it to number the output files is cheap.
    running = Window.orderBy(*PARTITIONS).rowsBetween(Window.unboundedPreceding, -1)
    slots = (plan.withColumn("first_slot", F.sum("n_files").over(running))
             .withColumn("first_slot", F.coalesce("first_slot", F.lit(0))))
    total = max(1, int(plan.agg(F.sum("n_files")).first()[0] or 1))
    data_cols = [c for c in lake.columns if c not in PARTITIONS]
    spread = (lake.join(F.broadcast(slots), list(PARTITIONS))
              .withColumn("_slot", F.col("first_slot") + F.pmod(
                  F.xxhash64(*[F.col(c) for c in data_cols]), F.col("n_files")))
              .repartition(total, "_slot")
              .drop("first_slot", "n_files", "bytes"))
    stage = new_work_dir(spark, "compact-stage")
    spread.write.mode("overwrite").partitionBy(*PARTITIONS).parquet(stage)
    staged = read_lake(spark, stage)
    changed = (before.join(partition_counts(staged).withColumnRenamed("row_count", "after"),
                           list(PARTITIONS), "full")
               .where(~F.col("row_count").eqNullSafe(F.col("after"))).take(5))
    if changed:
        raise RuntimeError(f"compaction stopped before replacing anything: counts differ in {changed}")
    # Reading splits large files, so rows go back to their slots.
    (_sorted_for_lookup(staged.repartition(total, "_slot").drop("_slot"))
     .write.mode("overwrite").options(**LOOKUP_OPTIONS).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))
    _remove_tree(spark, stage)
    return partition_counts(read_lake(spark, path))


def _remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def count_files(spark: SparkSession, path: str) -> DataFrame:
    """Number of data files per lake partition."""
    return (read_lake(spark, path)
            .select(*PARTITIONS, F.col("_metadata.file_path").alias("f")).distinct()
            .groupBy(*PARTITIONS).agg(F.count("*").alias("files")))


def raw_load(listing: DataFrame, runs: DataFrame, raw_path: str,
             quarantine_path: str) -> DataFrame:
    """Append valid raw rows by retailer and date; quarantine the others.

    A row is valid with a known run and a real name; otherwise its reason is
    ``no_run`` or ``no_name``, the first that applies.  Returns row counts per
    retailer, date and status of this load.
    """
    tagged = (listing.join(runs.select("run_id", "retailer", "snapshot_date",
                                       F.lit(True).alias("_has_run")), "run_id", "left")
              .withColumn("status", F.when(F.col("_has_run").isNull(), "no_run")
                          .when(is_blank_name(F.col("product_name")), "no_name")
                          .otherwise("valid"))
              .drop("_has_run")
              .persist(StorageLevel.MEMORY_AND_DISK))
    valid = tagged.where(F.col("status") == "valid").drop("status")
    (valid.write.mode("append").partitionBy(*PARTITIONS).parquet(raw_path))
    (tagged.where(F.col("status") != "valid")
     .withColumnRenamed("status", "reason").write.mode("append").parquet(quarantine_path))
    return tagged.groupBy(*PARTITIONS, "status").agg(F.count("*").alias("row_count"))
