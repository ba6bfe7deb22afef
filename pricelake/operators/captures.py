"""Jobs over captured pages: counts, coverage, rejects, facets and manifests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.layouts import PROFILES, ListingProfile, retailers_with
from pricelake.functions.text import WS
from pricelake.operators.extract import (PAGE_KEY, explode_products, listing_url, page_count, product_rows,
                                         readable_pages, voids_page)
from pricelake.sinks.versions import VersionedTable

# Facet labels that are dietary filters or a misspelt brand, and the brand
# name that replaces the misspelling.
NOT_BRANDS = ("Vegan", "Vegetarian", "Giannis")
ADDED_BRAND = "Gianni's"


def page_counts(parsed: DataFrame) -> DataFrame:
    """The page count (or advertised total) each captured first page shows."""
    return (parsed.where(F.col("page") == 1)
            .select("page_id", "retailer", "category", "snapshot_date",
                    page_count(F.col("pager_texts")).alias("page_count")))


def crawl_manifest(counted: DataFrame,
                   profiles: Iterable[ListingProfile] = PROFILES) -> DataFrame:
    """Listing URLs of pages 1..n per category and date with a captured page 1.

    ``counted`` is the output of ``with_latest_and_count``.
    """
    heads = (counted.where(F.col("first_page_count").isNotNull())
             .select(*PAGE_KEY, "last_page").distinct())
    pages = heads.select(*PAGE_KEY, F.explode(
        F.when(F.col("last_page") >= 1, F.sequence(F.lit(1), F.col("last_page")))
        .otherwise(F.array().cast("array<int>"))).alias("page"))
    url = listing_url(F.col("retailer"), F.col("category"), F.col("page"), profiles)
    return pages.select(*PAGE_KEY, "page", url.alias("url"))


def page_coverage(counted: DataFrame) -> DataFrame:
    """Pages expected, captured, missing, failed and past the last page.

    A single-page listing expects its one page, whatever total it advertises.
    """
    latest = counted.where(F.col("is_latest"))
    expected = F.when(F.col("first_page_count").isNotNull(), F.col("last_page"))
    in_range = (F.col("page") >= 1) & (F.col("page") <= expected)
    failed = F.col("error").isNotNull()
    agg = latest.groupBy(*PAGE_KEY).agg(
        F.max(expected).alias("expected"),
        F.count_distinct(F.when(in_range | expected.isNull(), F.col("page"))).alias("captured"),
        F.count_distinct(F.when((in_range | expected.isNull()) & failed,
                                F.col("page"))).alias("failed"),
        F.count_distinct(F.when(F.col("page") > expected, F.col("page"))).alias("beyond"))
    has_count = F.col("expected").isNotNull()
    return agg.select(
        *PAGE_KEY, F.col("expected").cast("int"),
        F.col("captured").cast("int"),
        F.when(has_count, F.col("expected") - F.col("captured")).cast("int").alias("missing"),
        F.col("failed").cast("int"),
        F.when(has_count, F.col("beyond")).cast("int").alias("beyond"))


def category_coverage(counted: DataFrame) -> DataFrame:
    """Products extracted against the total the site advertises."""
    heads = (counted.where(F.col("first_page_count").isNotNull())
             .select(*PAGE_KEY, F.when(retailers_with(PROFILES, page_count="single_page"),
                                       F.col("first_page_count")).alias("advertised"))
             .distinct())
    extracted = (explode_products(readable_pages(counted).where(F.col("error").isNull()))
                 .groupBy(*PAGE_KEY).agg(F.count("*").alias("extracted")))
    return (heads.join(extracted, list(PAGE_KEY), "left")
            .withColumn("extracted", F.coalesce("extracted", F.lit(0)).cast("bigint"))
            .withColumn("ratio", F.when(F.col("advertised") != 0,
                                        F.col("extracted") / F.col("advertised")))
            .select(*PAGE_KEY, "extracted", F.col("advertised").cast("int"), "ratio"))


def failure_reason(profiles: Iterable[ListingProfile] = PROFILES) -> Column:
    """Why a parsed page gives no product rows; null when it gives some.

    The first that applies: ``no_profile`` (nobody has said how to read this
    retailer), ``no_html``, ``beyond_last_page``, ``no_title``, ``no_products``.
    """
    in_range = (F.col("page") >= 1) & (F.col("page") <= F.col("last_page"))
    return (F.when(F.col("error") == "no_profile", "no_profile")
            .when(F.col("error").isNotNull(), "no_html")
            .when(F.col("page") > F.col("last_page"), "beyond_last_page")
            .when(in_range & (product_rows(profiles) > 0), F.lit(None).cast("string"))
            .when(voids_page(F.col("names")), "no_title")
            .otherwise("no_products"))


def failed_pages(counted: DataFrame,
                 profiles: Iterable[ListingProfile] = PROFILES) -> DataFrame:
    """Latest captures that yield no product rows, with the reason."""
    return (counted.where(F.col("is_latest"))
            .select("page_id", *PAGE_KEY, "page", failure_reason(profiles).alias("reason"))
            .where(F.col("reason").isNotNull()))


def rejects_table(spark: SparkSession, root: str) -> VersionedTable:
    """Pages without products, kept beside the products under ``root``."""
    return VersionedTable(spark, f"{root}/_rejects", ("page_id",), ("page_id",))


def recapture_queue(counted: DataFrame,
                    profiles: Iterable[ListingProfile] = PROFILES) -> DataFrame:
    """Pages to fetch again: those of 1..n never captured or without products.

    Each category and date is reduced to one row that knows its captured pages,
    so the pages are parsed once and nothing is joined.
    """
    seen = F.struct("page_id", failure_reason(profiles).alias("reason"))
    days = (counted.where(F.col("is_latest")).groupBy(*PAGE_KEY)
            .agg(F.max("last_page").alias("last_page"),
                 F.map_from_entries(F.collect_list(F.struct("page", seen.alias("seen")))).alias("captured")))
    wanted = days.where(F.col("last_page") >= 1).select(
        *PAGE_KEY, "captured", F.explode(F.sequence(F.lit(1), F.col("last_page"))).alias("page"))
    capture = F.try_element_at("captured", F.col("page"))
    url = listing_url(F.col("retailer"), F.col("category"), F.col("page"), profiles)
    return (wanted.withColumn("capture", capture)
            .where(F.col("capture").isNull() | F.col("capture.reason").isNotNull())
            .select(*PAGE_KEY, "page", url.alias("url"),
                    F.coalesce("capture.reason", F.lit("missing")).alias("reason"),
                    F.col("capture.page_id").alias("page_id")))


def misaligned_pages(counted: DataFrame) -> DataFrame:
    """aldi pages whose three field lists differ in length."""
    latest = counted.where(F.col("is_latest") & (F.col("retailer") == "aldi")
                           & F.col("error").isNull())
    sizes = latest.select("page_id", "category", "snapshot_date", "page",
                          F.size("names").alias("names"), F.size("prices").alias("prices"),
                          F.size("weights").alias("weights"))
    lo = F.least("names", "prices", "weights")
    hi = F.greatest("names", "prices", "weights")
    return (sizes.where(lo != hi)
            .withColumn("kept", lo).withColumn("dropped", hi - lo))


def facet_labels(parsed_first_pages: DataFrame) -> DataFrame:
    """``kind``, ``label`` and ``snapshot_date`` of every usable facet label.

    Labels after the Brand heading are brands (count groups removed, right
    side stripped), labels before it are sub-categories (stripped on both
    sides); dietary filters and a misspelt brand are left out.
    """
    labels = (parsed_first_pages
              .where(F.col("brand_at").isNotNull() & F.col("error").isNull())
              .select("brand_at", "snapshot_date", F.posexplode("facets").alias("pos", "label"))
              .withColumn("label", F.regexp_replace("label", r"(?U)\(\d+\)", "")))
    is_brand = F.col("pos") >= F.col("brand_at")
    cleaned = F.when(is_brand, F.regexp_replace("label", f"{WS}+$", "")).otherwise(
        F.regexp_replace("label", f"^{WS}+|{WS}+$", ""))
    return (labels.select(F.when(is_brand, "brand").otherwise("sub_category").alias("kind"),
                          cleaned.alias("label"), "snapshot_date")
            .where((F.col("kind") != "brand") | ~F.col("label").isin(*NOT_BRANDS)))


def _added_brand(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([("brand", ADDED_BRAND)], "kind string, label string")


def brand_dictionary(parsed_first_pages: DataFrame) -> DataFrame:
    """Brands and sub-categories from first-page facet labels, corrected."""
    labels = facet_labels(parsed_first_pages).select("kind", "label")
    return labels.unionByName(_added_brand(parsed_first_pages)).distinct()


def refresh_brand_list(parsed_first_pages: DataFrame, brand_list: DataFrame,
                       retailer: str = "aldi") -> DataFrame:
    """The stored brand list merged with the brands that pages show.

    One row per retailer and brand, compared exactly, with the side it comes
    from and the first and last date of a page that shows it.  Listed brands
    stay, whatever the pages say; merging a result again adds nothing.
    """
    shown = (facet_labels(parsed_first_pages).where(F.col("kind") == "brand")
             .unionByName(_added_brand(parsed_first_pages), allowMissingColumns=True)
             .select(F.lit(retailer).alias("retailer"), F.col("label").alias("brand"),
                     F.lit(False).alias("listed"), F.lit(True).alias("found"), "snapshot_date"))
    listed = brand_list.select("retailer", "brand", F.lit(True).alias("listed"),
                               F.lit(False).alias("found"))
    return (shown.unionByName(listed, allowMissingColumns=True)
            .where(F.col("brand") != "").groupBy("retailer", "brand")
            .agg(F.max("listed").alias("listed"), F.max("found").alias("found"),
                 F.min("snapshot_date").alias("first_seen"),
                 F.max("snapshot_date").alias("last_seen")))


def unchanged_captures(pages: DataFrame) -> DataFrame:
    """Captures whose HTML equals the previous capture of the same page.

    Documents are compared by length and SHA-256 digest, computed where the
    page is read, so the window shuffles 40 bytes per capture instead of the
    document; two different documents of equal length sharing a digest is
    not a practical concern.
    """
    digest = pages.select("page_id", "retailer", "category", "page", "snapshot_date",
                          "fetched_at", F.sha2("html", 256).alias("h"),
                          F.length("html").alias("len"))
    w = Window.partitionBy("retailer", "category", "page").orderBy("fetched_at", "page_id")
    return (digest.withColumn("prev_page_id", F.lag("page_id").over(w))
            .withColumn("prev_h", F.lag("h").over(w))
            .withColumn("prev_len", F.lag("len").over(w))
            .where((F.col("len") > 0) & (F.col("len") == F.col("prev_len"))
                   & (F.col("h") == F.col("prev_h")))
            .select("page_id", "prev_page_id", "retailer", "category", "page",
                    "snapshot_date"))


def late_captures(pages: DataFrame) -> DataFrame:
    """Pages fetched after the day they belong to (UTC calendar days)."""
    fetched_day = F.to_date("fetched_at")
    return (pages.where(fetched_day > F.col("snapshot_date"))
            .select("page_id", "retailer", "category", "page", "snapshot_date",
                    "fetched_at",
                    F.datediff(fetched_day, F.col("snapshot_date")).alias("days_late")))


def capture_gaps(pages: DataFrame, tracked: DataFrame) -> DataFrame:
    """Runs of consecutive days without any capture of a tracked category."""
    enabled = tracked.where(F.col("enabled")).select("retailer", "category").distinct()
    dates = (pages.select("retailer", "category", "snapshot_date").distinct()
             .join(F.broadcast(enabled), ["retailer", "category"], "left_semi"))
    w = Window.partitionBy("retailer", "category").orderBy("snapshot_date")
    return (dates.withColumn("prev", F.lag("snapshot_date").over(w))
            .where(F.datediff("snapshot_date", "prev") > 1)
            .select("retailer", "category",
                    F.date_add("prev", 1).alias("gap_start"),
                    F.date_sub("snapshot_date", 1).alias("gap_end"),
                    (F.datediff("snapshot_date", "prev") - 1).cast("int").alias("days")))


def extraction_drops(counted: DataFrame, share: float = 0.5) -> DataFrame:
    """Captures of a category with under ``share`` of its usual product rows.

    Usual is the median of the up to five capture dates before; a category's
    first date has none.  ``empty_pages`` counts pages whose latest capture
    gives no row, also because it failed or lies beyond the last page.
    """
    read = F.col("error").isNull() & F.col("page").between(1, F.col("last_page"))
    pages = (counted.where("is_latest")
             .withColumn("rows", F.when(read, product_rows()).otherwise(0)))
    before = Window.partitionBy("retailer", "category").orderBy("snapshot_date").rowsBetween(-5, -1)
    return (pages.groupBy("retailer", "category", "snapshot_date")
            .agg(F.sum("rows").alias("extracted"), F.count("page").cast("int").alias("pages"),
                 F.count_if(F.col("page").isNotNull() & (F.col("rows") == 0)).cast("int")
                 .alias("empty_pages"))
            .withColumn("usual", F.percentile("extracted", F.lit(0.5)).over(before))
            .where(F.col("extracted") < share * F.col("usual"))
            .select("retailer", "category", "snapshot_date", "extracted", "usual", "pages", "empty_pages"))
