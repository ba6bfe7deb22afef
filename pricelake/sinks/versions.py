"""Keyed tables that grow by small versions instead of being rewritten.

Every write adds one folder, ``version=<n>``, that holds only the entities it
changes.  An entity (a product, an alert) is what its newest version says; a
version can also mark an entity as gone.  A write thus costs what the batch
costs, however long the history is.  From time to time :meth:`fold` puts all
versions into one, so that reading stays cheap.

A version counts once its write has ended.  A failed write leaves an
unfinished folder that readers skip and the next attempt replaces, so a
repeated write, or a replayed micro-batch, never counts twice.

Rows are sorted by a hash bucket of ``placed_by``; a read of some buckets skips
the other row groups by their statistics.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
MARKS = ("_version", "_gone", "_bucket")


@dataclass(frozen=True)
class VersionedTable:
    """A table under ``path`` whose rows belong to entities named by ``entity``.

    An entity may have several rows; a version that has any of them has all.
    """

    spark: SparkSession
    path: str
    entity: tuple[str, ...]
    placed_by: tuple[str, ...]
    buckets: int = DEFAULT_BUCKETS

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.placed_by), F.lit(self.buckets)).cast("int")

    def _finished(self, kind: str) -> dict[int, str]:
        """Folders of finished writes by number."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(conf)
        if not files.exists(root):
            return {}
        names = [status.getPath().getName() for status in files.listStatus(root)]
        return {int(name.partition("=")[2]): f"{self.path}/{name}" for name in names
                if name.startswith(f"{kind}=")
                and files.exists(jvm.org.apache.hadoop.fs.Path(root, f"{name}/_SUCCESS"))}

    def _folders(self) -> dict[int, str]:
        folded, versions = self._finished("folded"), self._finished("version")
        base = max(folded, default=-1)
        return ({base: folded[base]} if folded else {}) | {n: f for n, f in versions.items() if n > base}

    def next_version(self) -> int:
        return max(self._folders(), default=-1) + 1

    def _write(self, rows: DataFrame, folder: str) -> None:
        (rows.hint("rebalance", "_bucket").sortWithinPartitions("_bucket", *self.entity)
         .write.mode("overwrite").parquet(folder))

    def write(self, rows: DataFrame, gone: DataFrame | None = None, version: int | None = None) -> int:
        """Add a version with the new rows of some entities, and those that are ``gone``.

        Give ``version`` where a repeated write has to replace its first attempt.
        """
        version = self.next_version() if version is None else version
        marked = rows.withColumn("_gone", F.lit(False))
        if gone is not None:
            marked = marked.unionByName(gone.select(*self.entity, F.lit(True).alias("_gone")),
                                        allowMissingColumns=True)
        self._write(marked.withColumns({"_version": F.lit(version).cast("long"), "_bucket": self.bucket()}),
                    f"{self.path}/version={version}")
        return version

    def all_versions(self, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """Every row ever written, those of older versions included; None without any write."""
        folders = self._folders()
        if not folders:
            return None
        rows = self.spark.read.parquet(*folders.values())
        return rows if buckets is None else rows.where(F.col("_bucket").isin(sorted(buckets)))

    def version(self, number: int) -> DataFrame:
        """The rows that one version brought."""
        return self.spark.read.parquet(f"{self.path}/version={number}").where(~F.col("_gone")).drop(*MARKS)

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The newest rows of each entity; None without any write."""
        rows = self.all_versions(buckets)
        if rows is None:
            return None
        if len(self._folders()) > 1:
            newest = F.max("_version").over(Window.partitionBy(*self.entity))
            rows = rows.withColumn("_newest", newest).where("_version = _newest").drop("_newest")
        return rows.where(~F.col("_gone")).drop(*MARKS)

    def fold(self) -> None:
        """Put what all versions say into one; their folders stay for running readers."""
        rows, last = self.read(), max(self._folders(), default=None)
        if rows is not None:
            self._write(rows.withColumns({"_gone": F.lit(False), "_version": F.lit(last).cast("long"),
                                          "_bucket": self.bucket()}), f"{self.path}/folded={last}")

    def deliver(self, rows: DataFrame, covered: DataFrame | None = None) -> DataFrame:
        """Bring the table to ``rows`` and return only what is new or changed.

        ``rows`` has one row per entity.  Entities that ``rows`` no longer has
        are taken out, if ``covered`` is given only those that match one of its
        rows.  What was delivered before is remembered by the table itself, in
        the same write, so a rerun delivers nothing again.
        """
        known = self.read()
        if known is None:
            return self.version(self.write(rows))
        left = known.join(rows.select(*self.entity), list(self.entity), "left_anti")
        if covered is not None:
            left = left.join(covered.distinct(), covered.columns, "left_semi")
        return self.version(self.write(rows.subtract(known.select(rows.columns)), gone=left))
