"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators.extract import ship_package
from pricelake.session import new_work_dir
from pricelake.sources.tables import table_path


# Whole texts go to Python in batches of this many rows, which bounds memory.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Set up a session for operators that run Python on whole texts."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the corpus folder, such as ``documents``."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, table))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and the
    work behind ``df`` is done once.
    """
    prepare(df.sparkSession)
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
