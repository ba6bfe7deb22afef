"""Product extraction from captured listing pages, as Spark jobs.

Plan, per batch of pages:

1. Filter and prune the page scan first (retailer, category, date filters
   reach the Parquet reader; ``mapInArrow`` blocks pushdown, so nothing is
   filtered after it that could have been filtered before).
2. Parse each page once in ``mapInArrow`` (Arrow batches into the Python
   tokenizer).  The HTML is dropped right there, so no later shuffle moves it.
3. One window over (retailer, category, snapshot_date), ordered by page and
   newest capture, marks the latest capture of each page and reads the page
   count from the latest capture of page 1: a single shuffle of compact rows.
4. Keep pages 1..n and explode the zipped field lists into product rows.
"""

from __future__ import annotations

import os
import zipfile
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.functions.layouts import PROFILES, ListingProfile, retailers_with
from pricelake.session import shared_root
from pricelake.sources.tables import spread

PAGE_KEY = ("retailer", "category", "snapshot_date")
PAGE_COLUMNS = ("page_id", "retailer", "category", "page", "snapshot_date", "fetched_at")
PRODUCT_COLUMNS = ("retailer", "category", "snapshot_date", "page", "position",
                   "product_name", "price", "weight")

# Pages go to Python in batches of about this size, however many pages that is.
BATCH_BYTES = 4 * 1024 * 1024

_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context)."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = shared_root(spark).removeprefix("file:")
    archive = os.path.join(root, f"pricelake-{os.getpid()}-{key}.zip")
    if "://" not in root:
        with zipfile.ZipFile(archive, "w") as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(archive)
    _shipped.add(key)


def _page_reader(profiles: Iterable[ListingProfile], beside: bool):
    """Function over Arrow batches of pages, giving parsed records."""
    def parse_batches(batches):
        import pyarrow as pa

        from pricelake.functions.html import parse_page

        texts = pa.list_(pa.string())
        types = {"names": texts, "prices": texts, "weights": texts, "pager_texts": texts,
                 "facets": texts, "brand_at": pa.int32(), "error": pa.string()}
        if beside:
            types |= {"own_prices": texts, "own_weights": texts}
        for batch in batches:
            pages = [parse_page(retailer, html, profiles) for retailer, html in
                     zip(batch.column("retailer").to_pylist(), batch.column("html").to_pylist())]
            arrays = [batch.column(c) for c in PAGE_COLUMNS]
            arrays += [pa.array([p[k] for p in pages], type=t) for k, t in types.items()]
            yield pa.RecordBatch.from_arrays(arrays, names=[*PAGE_COLUMNS, *types])
    return parse_batches


def parse_pages(pages: DataFrame, profiles: Iterable[ListingProfile] = PROFILES,
                beside: bool = False) -> DataFrame:
    """One parsed record per page row: field lists, pager texts, facets.

    ``pages`` needs page_id, retailer, category, page, snapshot_date,
    fetched_at and html.  A bad document never fails the task: a null or empty
    one and one of a retailer without a profile get an ``error`` mark, anything
    else is read leniently.  ``beside`` adds ``own_prices`` and ``own_weights``,
    the fields that stand next to each name of a page without tiles.
    """
    ship_package(pages.sparkSession)
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    schema = T.StructType(list(schemas.PARSED_PAGE.fields))
    if beside:
        for name in ("own_prices", "own_weights"):
            schema = schema.add(name, T.ArrayType(T.StringType()))
    # Few large files (one row group each) give few scan tasks; only then is
    # the parse spread over more tasks, since that costs a shuffle of HTML.
    source = spread(pages.select(*PAGE_COLUMNS, "html"))
    return source.mapInArrow(_page_reader(tuple(profiles), beside), schema)


def page_count(pager_texts: Column, profiles: Iterable[ListingProfile] = PROFILES) -> Column:
    """Page count, or the advertised total of a single-page listing; 1 by default.

    By the profile's rule this is the first digit run of the first pager text
    (``1,234 products`` is 1), or the whole last pager text when it is all digits.
    """
    first = F.regexp_substr(F.try_element_at(pager_texts, F.lit(1)), F.lit("[0-9]+"))
    last = F.try_element_at(pager_texts, F.lit(-1))
    value = F.when(retailers_with(profiles, page_count="last_number"),
                   F.when(last.rlike("^[0-9]+$"), last)).otherwise(first)
    return F.coalesce(value.try_cast("int"), F.lit(1))


def with_latest_and_count(parsed: DataFrame,
                          profiles: Iterable[ListingProfile] = PROFILES) -> DataFrame:
    """Mark each page's latest capture and attach the category's page count.

    Adds ``is_latest`` (greatest fetched_at, then page_id, per retailer,
    category, date and page), ``page_count`` (this capture's own reading),
    ``first_page_count`` (reading of the latest page-1 capture, NULL when
    page 1 was not captured) and ``last_page`` (n pages to read: 1 for a
    single-page listing, otherwise the page-1 count, 1 when page 1 is missing).
    """
    ordered = Window.partitionBy(*PAGE_KEY).orderBy(
        F.col("page"), F.col("fetched_at").desc(), F.col("page_id").desc())
    whole = ordered.rowsBetween(Window.unboundedPreceding,
                                Window.unboundedFollowing)
    counted = parsed.withColumn(
        "page_count", page_count(F.col("pager_texts"), profiles))
    prev_page = F.lag("page").over(ordered)
    first_count = F.first(F.when(F.col("page") == 1, F.col("page_count")),
                          ignorenulls=True).over(whole)
    return (counted
            .withColumn("is_latest", prev_page.isNull() | (prev_page != F.col("page")))
            .withColumn("first_page_count", first_count)
            .withColumn("last_page",
                        F.when(retailers_with(profiles, page_count="single_page"), F.lit(1))
                        .otherwise(F.coalesce(F.col("first_page_count"), F.lit(1)))))


def voids_page(names: Column) -> Column:
    """A name link without a title empties its whole page."""
    return F.exists(names, lambda x: x.isNull())


def product_rows(profiles: Iterable[ListingProfile] = PROFILES) -> Column:
    """How many products a parsed page gives: its shortest field list."""
    sizes = F.least(F.size("names"), F.size("prices"))
    return (F.when(voids_page(F.col("names")), F.lit(0))
            .when(retailers_with(profiles, weight=None), sizes)
            .otherwise(F.least(sizes, F.size("weights"))))


def explode_products(parsed: DataFrame,
                     profiles: Iterable[ListingProfile] = PROFILES) -> DataFrame:
    """Product rows of parsed pages: field lists zipped and cut to the shortest.

    A page without tiles pairs three page-wide lists by position, so a missing
    field shifts later values onto the wrong product, exactly as its scraper
    did; a profile without a pack text gives null weights.
    """
    zipped = F.arrays_zip(F.col("names").alias("product_name"),
                          F.col("prices").alias("price"),
                          F.col("weights").alias("weight"))
    return (parsed
            .select(*PAGE_KEY, "page", F.posexplode(F.slice(zipped, 1, product_rows(profiles))))
            .select(*PAGE_KEY, "page",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("col.product_name").alias("product_name"),
                    F.col("col.price").alias("price"),
                    F.when(~retailers_with(profiles, weight=None), F.col("col.weight"))
                    .alias("weight"))
            .select(*PRODUCT_COLUMNS))


def readable_pages(counted: DataFrame) -> DataFrame:
    """Latest captures of pages 1..n with a document: the pages a run reads."""
    return counted.where(F.col("is_latest") & (F.col("page") >= 1)
                         & (F.col("page") <= F.col("last_page")))


def extract_products(pages: DataFrame,
                     profiles: Iterable[ListingProfile] = PROFILES) -> DataFrame:
    """Raw product rows from captured pages, per retailer profile."""
    profiles = tuple(profiles)
    counted = with_latest_and_count(parse_pages(pages, profiles), profiles)
    return explode_products(readable_pages(counted).where(F.col("error").isNull()), profiles)


def listing_url(retailer: Column, category: Column, page: Column,
                profiles: Iterable[ListingProfile] = PROFILES) -> Column:
    """The listing URL of a retailer category page, from its profile's template.

    Categories are substituted as stored, without escaping.
    """
    template = F.create_map(*[F.lit(x) for p in profiles for x in (p.retailer, p.url)])
    return F.replace(F.replace(template[retailer], F.lit("{category}"), category),
                     F.lit("{page}"), page.cast("string"))


def retailer_products(pages: DataFrame, profile: ListingProfile) -> DataFrame:
    """Products of one retailer read by the given profile, with their page's URL."""
    own = pages.where(F.col("retailer") == profile.retailer)
    url = listing_url(F.col("retailer"), F.col("category"), F.col("page"), [profile])
    return extract_products(own, [profile]).withColumn("url", url)


def realigned_products(pages: DataFrame,
                       profiles: Iterable[ListingProfile] = PROFILES) -> DataFrame:
    """Products of pages without tiles, with the price and pack beside each name.

    ``price`` and ``weight`` are what pairing by position gives the product,
    null where it gives no row; ``own_price`` and ``own_weight`` are the first
    ones between the product's name and the next name.  Also reads the pages
    that a name without a title voids.
    """
    profiles = tuple(profiles)
    listed = pages.where(retailers_with(profiles, tile=None))
    counted = with_latest_and_count(parse_pages(listed, profiles, beside=True), profiles)
    fields = ("names", "prices", "weights", "own_prices", "own_weights")
    rows = (readable_pages(counted).where(F.col("error").isNull())
            .select(*PAGE_KEY, "page", product_rows(profiles).alias("paired"),
                    F.posexplode(F.arrays_zip(*fields)))
            .where(F.col("col.names").isNotNull()))
    paired = F.col("pos") < F.col("paired")
    return rows.select(*PAGE_KEY, "page", (F.col("pos") + 1).cast("int").alias("position"),
                       F.col("col.names").alias("product_name"),
                       F.when(paired, F.col("col.prices")).alias("price"),
                       F.when(paired, F.col("col.weights")).alias("weight"),
                       F.col("col.own_prices").alias("own_price"),
                       F.col("col.own_weights").alias("own_weight"))


def tracked_pages(pages: DataFrame, tracked: DataFrame) -> DataFrame:
    """Pages of enabled tracked categories (exact retailer and category).

    The tracked list is a small lookup table, so the semi-join broadcasts
    it and the page scan is never shuffled for it.
    """
    enabled = (tracked.where(F.col("enabled"))
               .select("retailer", "category").distinct())
    return pages.join(F.broadcast(enabled), ["retailer", "category"], "left_semi")


def latest_captures(pages: DataFrame) -> DataFrame:
    """The last capture of each page per retailer, category and date.

    Greatest fetched_at wins, ties broken by the greatest page_id.  An
    aggregation with ``max_by`` lets each map task keep only its own winner
    before the shuffle, so recaptures are dropped early.
    """
    cols = pages.columns
    key = [*PAGE_KEY, "page"]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]),
                      F.struct("fetched_at", "page_id"))
    return (pages.groupBy(*key).agg(winner.alias("w"))
            .select(*[F.col(f"w.{c}").alias(c) for c in cols]))
