"""Dated snapshot files: ``[folder/]prefix_YYYYMMDD.csv|parquet``.

A snapshot is one file of exactly that name; many snapshots are written in
parallel, and rewriting the same path replaces it.  CSV is written so that pound signs, commas, quotes, newlines and leading or
trailing blanks read back unchanged.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.operators.extract import ship_package
from pricelake.sinks.hadoop_files import HadoopFiles

CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
DATED_NAME = r"(?:^|/)(([^/]*)_([0-9]{8})\.(csv|parquet))(?:/|$)"


class UnsupportedFormat(ValueError):
    """Raised before anything is written when a format is not csv or parquet."""


def check_format(file_format: str) -> str:
    fmt = (file_format or "").lower()
    if fmt not in ("csv", "parquet"):
        raise UnsupportedFormat("Supported formats are 'csv' and 'parquet'")
    return fmt


def write_snapshot(df: DataFrame, path: str, file_format: str) -> str:
    """Write ``df`` in its order as one file at ``path``, replacing what is there."""
    root, _, name = path.rstrip("/").rpartition("/")
    numbered = df.withColumns({"_path": F.lit(name), "_row": F.monotonically_increasing_id()})
    write_files(numbered, {name: file_format}, root, order=["_row"], fields=df.columns)
    return path


def write_files(rows: DataFrame, formats: dict[str, str], root: str, order: list[str],
                fields: Iterable[str] = schemas.RAW_PRODUCT_FIELDS) -> None:
    """Write each ``_path`` of ``rows`` as one file under ``root``.

    ``formats`` names the format of every path; one without rows gets a file
    without rows, a copy of one that is written once.  All other files of a
    format are written by one job, each by one task, into a staging folder;
    then each is moved to its exact name, which replaces an older file in one
    step.
    """
    spark, fields = rows.sparkSession, list(fields)
    formats = {path: check_format(kind) for path, kind in formats.items()}
    stage, files = f"{root}/_staging-{uuid.uuid4().hex}", HadoopFiles(spark, root)
    try:
        for kind in sorted(set(formats.values())):
            paths = sorted(path for path, k in formats.items() if k == kind)
            numbers = spark.createDataFrame(list(enumerate(paths)), "_file long, _path string")
            chosen = rows.join(F.broadcast(numbers), "_path")
            options = CSV_WRITE_OPTIONS if kind == "csv" else {}
            (chosen.repartition("_file").sortWithinPartitions("_file", *order).select("_file", *fields)
             .write.options(**options).partitionBy("_file").format(kind).save(f"{stage}/{kind}"))
            written = {int(folder.partition("=")[2]) for folder in files.names(f"{stage}/{kind}", "_file=")}
            if len(written) < len(paths):
                empty = f"{stage}/{kind}-empty"
                rows.select(*fields).limit(0).coalesce(1).write.options(**options).format(kind).save(empty)
                (part,) = files.names(empty, "part-")
                empty = f"{empty}/{part}"
            for number, path in enumerate(paths):
                folder = f"{stage}/{kind}/_file={number}"
                if number not in written:
                    files.copy(empty, f"{folder}/part-empty")
                (part,) = files.names(folder, "part-")
                files.move(f"{folder}/{part}", f"{root}/{path}")
    finally:
        files.remove(stage)


def _footer_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row count in each Parquet footer, null if it cannot be read."""
    def count(footer: bytes | None) -> int | None:
        try:
            return pq.read_metadata(pa.BufferReader(b"PAR1" + (footer or b""))).num_rows
        except (pa.ArrowException, OSError):
            return None

    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("_path"), pa.array([count(x.as_py()) for x in batch.column("footer")], pa.int64())],
            ["_path", "expected"])


def _damaged_parquet(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """``_path`` and ``record`` of files that do not give all rows their footer counts."""
    ship_package(spark)
    # A file ends in its footer, the footer's length in four bytes, the lowest first, and "PAR1".
    length = F.conv(F.concat(*(F.hex(F.substring("content", -k, 1)) for k in (5, 6, 7, 8))), 16, 10)
    size = F.least(length.cast("long") + 8, F.octet_length("content")).cast("int")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root)
             .select(F.col("_metadata.file_path").alias("_path"),
                     F.col("content").substr(-size, size).alias("footer"))
             .mapInArrow(_footer_rows, "_path string, expected long"))
    # The hash makes Spark read the values, not only the footers.
    found = rows.groupBy("_path").agg(F.count("*").alias("found"), F.bit_xor(
        F.xxhash64(*schemas.SNAPSHOT_FILE.fieldNames())).alias("_values"))
    found = found.where("found > 0 or _values is not null")
    n = F.coalesce("found", F.lit(0))
    return (files.join(found, "_path", "left").where(F.col("expected").isNull() | (F.col("expected") != n))
            .select("_path", F.when(F.col("expected").isNull(), "not a whole Parquet file").otherwise(
                F.format_string("%d of %d rows can be read", n, "expected")).alias("record")))


def read_snapshot_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """All dated snapshot files under ``root``, CSV and Parquet together.

    Returns (rows, unreadable): rows carry ``file`` (the snapshot's path
    relative to the root), ``prefix`` and ``snapshot_date`` from the dated
    name; CSV records that do not parse are listed apart with their file
    instead of failing the job, and so are Parquet files of which some or all
    rows cannot be read.
    """
    root = root.rstrip("/")
    csv_schema = T.StructType([*schemas.SNAPSHOT_FILE.fields,
                               T.StructField("_corrupt", T.StringType())])
    csv = (spark.read.schema(csv_schema).options(**CSV_READ_OPTIONS)
           .option("columnNameOfCorruptRecord", "_corrupt")
           .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
           .csv(root)
           .withColumn("_path", F.col("_metadata.file_path")))
    parquet = (spark.read.schema(schemas.SNAPSHOT_FILE)
               .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
               .option("ignoreCorruptFiles", "true").parquet(root)
               .withColumn("_corrupt", F.lit(None).cast("string"))
               .withColumn("_path", F.col("_metadata.file_path")))
    both = csv.unionByName(parquet)
    relative = F.regexp_replace(F.col("_path"), r"^.*?" + re.escape(root) + "/", "")
    both = (both.withColumn("_rel", relative)
            .withColumn("file", F.regexp_extract("_rel", r"^(.*?[^/]*_[0-9]{8}\.(?:csv|parquet))"
                                                 r"(?:/|$)", 1))
            .withColumn("prefix", F.regexp_extract("file", DATED_NAME, 2))
            .withColumn("snapshot_date",
                        F.to_date(F.regexp_extract("file", DATED_NAME, 3), "yyyyMMdd")))
    rows = (both.where(F.col("_corrupt").isNull())
            .select("file", "prefix", "snapshot_date", *schemas.RAW_PRODUCT_FIELDS))
    bad = both.where(F.col("_corrupt").isNotNull()).select(
        "file", *schemas.RAW_PRODUCT_FIELDS, F.col("_corrupt").alias("record"))
    broken = _damaged_parquet(spark, root, parquet).select(
        F.regexp_replace("_path", r"^.*?" + re.escape(root) + "/", "").alias("file"), "record")
    bad = bad.unionByName(broken, allowMissingColumns=True)
    return rows, bad
