"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.session import apply_runtime_conf


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables from ``base`` with its declared schema.

    Dates derived from timestamps are UTC calendar dates, so the session
    time zone is set to UTC before any job plans on the data.
    """
    apply_runtime_conf(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one task per core.

    A table stored as a few large files with one row group each is read by
    as many tasks as it has row groups, which leaves cores idle during
    row-local work (regex cleaning, parsing).  Only then are rows dealt
    round-robin to more partitions; a normally laid-out large table already
    has enough splits and is left alone, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def scrape_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scrape_runs")


def listing_rows(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "listing_rows"))


def page_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_snapshots")


def tracked_categories(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tracked_categories")


def brand_list(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "brand_list")


def alert_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alert_rules")


def staples_basket(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "staples_basket")
