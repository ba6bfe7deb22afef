"""Naming, moving and removing files on whatever file system Spark writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFiles:
    """File operations below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.hadoop, self.gateway = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._gateway
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.files = self.hadoop.fs.Path(root).getFileSystem(self.conf)
        self.context = self.hadoop.fs.FileContext.getFileContext(self.files.getUri(), self.conf)

    def names(self, folder: str, start: str) -> list[str]:
        """Names in ``folder`` that begin with ``start``; none if it doesn't exist."""
        path = self.hadoop.fs.Path(folder)
        found = self.files.listStatus(path) if self.files.exists(path) else []
        return [s.getPath().getName() for s in found if s.getPath().getName().startswith(start)]

    def move(self, source: str, target: str) -> None:
        """Give a file its final name; an older file of that name is replaced."""
        target = self.hadoop.fs.Path(target)
        self.files.mkdirs(target.getParent())
        rename = getattr(self.hadoop.fs, "Options$Rename")
        options = self.gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        self.context.rename(self.hadoop.fs.Path(source), target, options)

    def copy(self, source: str, target: str) -> None:
        """Write a second file with the content of ``source``."""
        self.hadoop.fs.FileUtil.copy(self.files, self.hadoop.fs.Path(source),
                                     self.files, self.hadoop.fs.Path(target), False, self.conf)

    def remove(self, folder: str) -> None:
        """Delete a folder that the caller made in this run."""
        self.files.delete(self.hadoop.fs.Path(folder), True)
