"""Incremental jobs equal their batch versions under any split and restart.

The streamed input is the sf0.01 tables cut into several files; the second
half of the files is added only after a first run has stopped, so the second
run resumes from the checkpoint.  Late rows are forced by ordering files so
that later dates arrive first.
"""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import history, prices
from pricelake.plans import history as price_jobs
from pricelake.plans import lake as lake_jobs
from pricelake.plans import streams
from pricelake.sinks import lake
from pricelake.sources import tables
from tests.compare import diff_rows


def _split(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, newest ``order_col`` values first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        Window.orderBy(F.col(order_col).desc())))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, inbox, files):
    for i in files:
        for name in os.listdir(paths[i]):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(paths[i], name), os.path.join(inbox, f"f{i}-{name}"))


def _same(df1, df2):
    missing, extra = diff_rows([tuple(r) for r in df1.collect()],
                               [tuple(r) for r in df2.select(*df1.columns).collect()])
    assert not missing and not extra, (missing[:3], extra[:3])


@pytest.fixture
def listing_parts(spark, sf_mid, scratch):
    rows = tables.read_table(spark, sf_mid, "listing_rows").withColumn(
        "_d", F.col("loaded_at"))
    paths = _split(spark, rows.drop("_d"), os.path.join(scratch, "parts"), 4, "loaded_at")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    return paths, inbox


def test_streamed_price_changes_equal_batch(spark, sf_mid, scratch, listing_parts):
    paths, inbox = listing_parts
    root = os.path.join(scratch, "out")
    _stage(paths, inbox, [0, 1])
    streams.streaming_price_changes(spark, sf_mid, source=inbox, root=root)
    _stage(paths, inbox, [2, 3])
    got = streams.streaming_price_changes(spark, sf_mid, source=inbox, root=root)
    want = prices.price_changes(prices.daily_prices(
        tables.listing_rows(spark, sf_mid), tables.scrape_runs(spark, sf_mid)))
    _same(got, want)


def test_streamed_clean_rows_land_once(spark, sf_mid, scratch, listing_parts):
    paths, inbox = listing_parts
    root = os.path.join(scratch, "out")
    _stage(paths, inbox, [0, 1, 2])
    streams.streaming_clean_products(spark, sf_mid, source=inbox, root=root)
    _stage(paths, inbox, [3])
    streams.streaming_clean_products(spark, sf_mid, source=inbox, root=root)
    got = streams.streaming_clean_products(spark, sf_mid, source=inbox, root=root)
    want = lake_jobs.write_partitioned_lake(spark, sf_mid, os.path.join(scratch, "batch"))
    _same(got, want)


def test_streamed_category_counts(spark, sf_mid, scratch, listing_parts):
    paths, inbox = listing_parts
    root = os.path.join(scratch, "out")
    _stage(paths, inbox, [0, 1])
    streams.streaming_category_counts(spark, sf_mid, source=inbox, root=root)
    _stage(paths, inbox, [2, 3])
    got = streams.streaming_category_counts(spark, sf_mid, source=inbox, root=root)
    want = (tables.read_table(spark, sf_mid, "listing_rows")
            .groupBy(F.window("loaded_at", "1 day").start.alias("window_start"), "category")
            .agg(F.count("*").alias("row_count")))
    _same(got, want)


@pytest.fixture
def page_parts(spark, sf_mid, scratch):
    pages = tables.read_table(spark, sf_mid, "page_snapshots")
    paths = _split(spark, pages, os.path.join(scratch, "pparts"), 3, "fetched_at")
    inbox = os.path.join(scratch, "pinbox")
    os.makedirs(inbox)
    return paths, inbox


def test_incremental_ingest_equals_backfill(spark, sf_mid, scratch, page_parts):
    paths, inbox = page_parts
    root = os.path.join(scratch, "ingest")
    _stage(paths, inbox, [0])
    streams.incremental_ingest(spark, sf_mid, source=inbox, root=root)
    _stage(paths, inbox, [1, 2])
    streams.incremental_ingest(spark, sf_mid, source=inbox, root=root)
    batch_path = os.path.join(scratch, "batch")
    lake_jobs.backfill_snapshots(spark, sf_mid, path=batch_path)
    _same(lake.read_lake(spark, f"{root}/lake"), lake.read_lake(spark, batch_path))


def test_capture_monitor_counts(spark, sf_mid, scratch, page_parts):
    paths, inbox = page_parts
    root = os.path.join(scratch, "monitor")
    _stage(paths, inbox, [0, 1])
    streams.streaming_capture_monitor(spark, sf_mid, source=inbox, root=root)
    _stage(paths, inbox, [2])
    got = streams.streaming_capture_monitor(spark, sf_mid, source=inbox, root=root)
    pages = tables.read_table(spark, sf_mid, "page_snapshots")
    want = pages.groupBy("retailer", "snapshot_date").agg(
        F.count("*").alias("captures"), F.count_distinct("category", "page").alias("pages"),
        F.count_if(F.col("html").isNull() | (F.col("html") == "")).alias("failed"),
        F.count_if(F.to_date("fetched_at") > F.col("snapshot_date")).alias("late"),
        F.max("fetched_at").alias("last_fetched"))
    _same(got, want)


def test_history_merge_in_any_order(spark, sf_mid, scratch):
    daily = prices.daily_prices(tables.listing_rows(spark, sf_mid),
                                tables.scrape_runs(spark, sf_mid)).cache()
    root = os.path.join(scratch, "hist")
    late = daily.where(F.col("snapshot_date") < "2025-01-01")
    early = daily.where(F.col("snapshot_date") >= "2025-01-01")
    history.merge_daily(spark, root, early, buckets=8)
    history.merge_daily(spark, root, late, buckets=8)
    history.merge_daily(spark, root, late, buckets=8)
    _same(history.read_table(spark, root, "price_history"), history.price_intervals(daily))
    _same(history.read_table(spark, root, "product_dimension"), history.product_dimension(daily))


def test_schemas_are_explicit():
    assert schemas.LISTING_ROWS.fieldNames()[0] == "run_id"


def test_ingest_empties_a_date_whose_pages_now_fail(spark, sf_mid, scratch):
    import datetime as dt
    from tests.test_html import ALDI_PAGE
    # Captures made up for the test: a good page, then a failed recapture.
    tracked = tables.read_table(spark, sf_mid, "tracked_categories").where(
        (F.col("retailer") == "aldi") & F.col("enabled")).first().category
    day = dt.date(2025, 1, 31)
    first = [(1, "aldi", tracked, 1, "u", day, dt.datetime(2025, 1, 31, 6), ALDI_PAGE)]
    later = [(2, "aldi", tracked, 1, "u", day, dt.datetime(2025, 1, 31, 9), None)]
    inbox = os.path.join(scratch, "pages")
    schema = schemas.PAGE_SNAPSHOTS
    spark.createDataFrame(first, schema).write.parquet(os.path.join(inbox, "a"))
    root = os.path.join(scratch, "ingest")
    src = os.path.join(inbox, "*")
    counts = streams.incremental_ingest(spark, sf_mid, source=src, root=root)
    assert {(r.retailer, r.row_count) for r in counts.collect()} == {("aldi", 2)}
    spark.createDataFrame(later, schema).write.parquet(os.path.join(inbox, "b"))
    counts = streams.incremental_ingest(spark, sf_mid, source=src, root=root)
    assert counts.collect() == []


def test_streams_without_input_give_empty_tables(spark, sf_mid, scratch):
    inbox = os.path.join(scratch, "nothing")
    os.makedirs(inbox)
    for job, batch in ((streams.streaming_price_changes, price_jobs.price_changes),
                       (streams.streaming_clean_products, None), (streams.incremental_ingest, None)):
        got = job(spark, sf_mid, source=inbox, root=os.path.join(scratch, job.__name__))
        assert got.count() == 0
        assert batch is None or got.columns == batch(spark, sf_mid).columns


def _as_folder(spark, base, scratch, name, parts):
    """A tables folder where ``name`` is a folder of files, as large tables are stored."""
    path = tables.table_path(scratch, name)
    tables.read_table(spark, base, name).repartition(parts).write.parquet(path)
    return scratch


@pytest.mark.parametrize("parts", [1, 3])
def test_capture_monitor_reads_a_table_stored_as_a_folder(spark, sf_small, scratch, parts):
    base = _as_folder(spark, sf_small, scratch, "page_snapshots", parts)
    monitor = streams.streaming_capture_monitor(spark, base)
    assert monitor.count() > 0
    _same(streams.streaming_capture_monitor(spark, sf_small), monitor)


def test_capture_monitor_without_pages_is_empty(spark, sf_small, scratch):
    out = streams.streaming_capture_monitor(spark, sf_small, source=scratch)
    assert out.columns[:3] == ["retailer", "snapshot_date", "captures"] and out.count() == 0


def test_category_counts_read_a_table_stored_as_a_folder(spark, sf_small, scratch):
    base = _as_folder(spark, sf_small, scratch, "listing_rows", 3)
    counts = streams.streaming_category_counts(spark, base)
    total = counts.agg(F.sum("row_count")).first()[0]
    assert total == tables.listing_rows(spark, sf_small).where("loaded_at is not null").count()


def test_category_counts_without_rows_are_empty(spark, sf_small, scratch):
    out = streams.streaming_category_counts(spark, sf_small, source=scratch)
    assert out.columns == ["window_start", "category", "row_count"] and out.count() == 0
