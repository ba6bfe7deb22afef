"""Captured pages kept as loose HTML files, one file per page.

Layout under the root: ``<retailer>/<category>/<YYYY-MM-DD>/page-<n>.html``.
Each file is read whole as one row; retailer, category, date and page come
from its path, the fetch time from the file's modification time, and the
listing URL from the retailer's template.  The result has the schema of
``page_snapshots``, so every page job can run on it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.captures import listing_url

PAGE_PATH = r"([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/page-([0-9]+)\.html$"


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """All ``*.html`` page files under ``root`` as page capture rows.

    Files whose path does not follow the layout get NULL keys and can be
    found with ``retailer IS NULL``; they never fail the read.
    """
    files = (spark.read.text(root, wholetext=True, recursiveFileLookup=True,
                             pathGlobFilter="*.html")
             .select(F.col("value").alias("html"),
                     F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("fetched_at")))

    def part(i):
        return F.nullif(F.regexp_extract("path", PAGE_PATH, i), F.lit(""))

    rows = files.select(
        F.xxhash64("path").alias("page_id"), part(1).alias("retailer"),
        part(2).alias("category"), part(4).cast("int").alias("page"),
        part(3).cast("date").alias("snapshot_date"), "fetched_at", "html")
    return rows.select("page_id", "retailer", "category", "page",
                       listing_url(F.col("retailer"), F.col("category"), F.col("page"))
                       .alias("url"),
                       "snapshot_date", "fetched_at", "html")
