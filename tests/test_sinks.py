"""Lake writes, compaction, dated snapshot files and their round trip."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import extract
from pricelake.plans import lake as lake_jobs
from pricelake.plans import steps
from pricelake.sinks import lake, snapshots
from pricelake.sources import tables
from tests.test_html import TESCO_PAGE

ROWS = "retailer string, snapshot_date date, v string"


def _frame(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def test_write_replaces_only_touched_partitions(spark, scratch):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    path = os.path.join(scratch, "lake")
    lake.write_partitions(_frame(spark, [("aldi", d1, "a"), ("aldi", d2, "b")]), path)
    counts = lake.write_partitions(_frame(spark, [("aldi", d2, "c"), ("aldi", d2, "c")]), path)
    assert {(r.snapshot_date, r.row_count) for r in counts.collect()} == {(d2, 2)}
    again = lake.write_partitions(_frame(spark, [("aldi", d2, "c"), ("aldi", d2, "c")]), path)
    assert again.collect() == counts.collect()
    rows = sorted((r.snapshot_date, r.v) for r in lake.read_lake(spark, path).collect())
    assert rows == [(d1, "a"), (d2, "c"), (d2, "c")]


def test_query_reads_only_matching_partitions(spark, scratch, capsys):
    path = os.path.join(scratch, "lake")
    days = [dt.date(2025, 1, d) for d in range(1, 6)]
    lake.write_partitions(_frame(spark, [(r, d, "x") for r in ("aldi", "tesco") for d in days]),
                          path)
    df = lake.query_lake(spark, path, "aldi", "2025-01-02", "2025-01-03")
    assert df.count() == 2
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(retailer" in plan
    assert lake.query_lake(spark, path, "aldi", "2030-01-01", "2030-01-02").count() == 0


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    path = os.path.join(scratch, "lake")
    day = dt.date(2025, 1, 1)
    for i in range(4):
        (_frame(spark, [("aldi", day, f"r{i}-{j}") for j in range(50)] + [("aldi", day, "dup")])
         .repartition(3).write.mode("append").partitionBy("retailer", "snapshot_date")
         .parquet(path))
    before = sorted(r.v for r in lake.read_lake(spark, path).collect())
    assert lake.count_files(spark, path).first().files > 1
    counts = lake.compact_lake(spark, path).collect()
    assert [(r.retailer, r.row_count) for r in counts] == [("aldi", 204)]
    assert sorted(r.v for r in lake.read_lake(spark, path).collect()) == before
    assert lake.count_files(spark, path).first().files == 1


def test_compaction_ignores_the_read_split_size(spark, scratch):
    path, split = os.path.join(scratch, "lake"), "spark.sql.files.maxPartitionBytes"
    day, usual = dt.date(2025, 1, 1), spark.conf.get("spark.sql.files.maxPartitionBytes")
    (spark.range(60_000).select(F.lit("aldi").alias("retailer"), F.lit(day).alias("snapshot_date"),
                                F.sha2(F.col("id").cast("string"), 256).alias("v"))
     .repartition(6).write.option("parquet.block.size", 65536)
     .partitionBy("retailer", "snapshot_date").parquet(path))
    spark.conf.set(split, "128k")
    try:
        assert lake.compact_lake(spark, path).first().row_count == 60_000
        assert lake.count_files(spark, path).first().files == 1
    finally:
        spark.conf.set(split, usual)


TRICKY = [("Fish, Chips & \"Peas\"", "£1,299.00", "  400g", "frozen"),
          ("Line\nbreak", "£0.30", None, "bakery"),
          ("  leading blanks", "85p", "", "bakery")]


@pytest.mark.parametrize("fmt", ["csv", "PARQUET"])
def test_snapshot_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame(TRICKY, "product_name string, price string, weight string, "
                                       "category string")
    root = os.path.join(scratch, "snaps")
    name = f"aldi/raw/aldi_20250131.{fmt.lower()}"
    snapshots.write_snapshot(df, f"{root}/{name}", fmt)
    snapshots.write_snapshot(df, f"{root}/{name}", fmt)
    assert os.path.isfile(f"{root}/{name}") and not [n for n in os.listdir(root) if n.startswith("_staging")]
    rows, bad = snapshots.read_snapshot_files(spark, root)
    got = sorted(tuple(r) for r in rows.collect())
    assert bad.collect() == []
    assert {r[0] for r in got} == {name}
    assert {r[1] for r in got} == {"aldi"}
    assert {r[2] for r in got} == {dt.date(2025, 1, 31)}
    want = sorted((n, p, w if w else None, c) for n, p, w, c in TRICKY)
    assert sorted((r[3], r[4], r[5] if r[5] else None, r[6]) for r in got) == want


def test_unsupported_format_fails_before_writing(spark, scratch):
    target = os.path.join(scratch, "never")
    df = spark.createDataFrame(TRICKY, "a string, b string, c string, d string")
    with pytest.raises(snapshots.UnsupportedFormat):
        snapshots.write_snapshot(df, target, "json")
    assert not os.path.exists(target)


def test_raw_load_quarantines_with_first_reason(spark, scratch):
    listing = spark.createDataFrame(
        [(1, "c", "Tea"), (1, "c", "Tea"), (1, "c", " N/A "), (9, "c", None)],
        "run_id long, category string, product_name string")
    runs = spark.createDataFrame([(1, "aldi", dt.date(2025, 1, 1))],
                                 "run_id long, retailer string, snapshot_date date")
    counts = lake.raw_load(listing, runs, f"{scratch}/raw", f"{scratch}/q")
    got = {(r.retailer, r.status): r.row_count for r in counts.collect()}
    assert got == {("aldi", "valid"): 2, ("aldi", "no_name"): 1, (None, "no_run"): 1}
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert sorted(r.reason for r in quarantined.collect()) == ["no_name", "no_run"]
    assert spark.read.parquet(f"{scratch}/raw").where(F.col("retailer") == "aldi").count() == 2


def test_retailer_csv_export_writes_every_captured_date(spark, data_root, scratch):
    from pricelake.plans import lake as lake_jobs
    base = os.path.join(data_root, "odd")
    report = {r.snapshot_date: r.products for r in
              lake_jobs.retailer_csv_export(spark, base, "tesco", root=scratch).collect()}
    folder = os.path.join(scratch, "tesco")
    for day, products in report.items():
        part = os.path.join(folder, f"snapshot_date={day.isoformat()}")
        texts = [open(os.path.join(part, f), encoding="utf-8").read()
                 for f in os.listdir(part) if f.endswith(".csv")]
        assert texts and all(t.startswith("product_name,price,weight,category\n") for t in texts)
        if products == 0:
            assert texts == ["product_name,price,weight,category\n"]
    back = (spark.read.options(**snapshots.CSV_READ_OPTIONS)
            .schema("product_name string, price string, weight string, category string")
            .csv(folder))
    assert back.count() == sum(report.values())


def test_csv_export_and_tagging_cover_every_retailer(spark, sf_small, scratch):
    pages = tables.page_snapshots(spark, sf_small)
    captured = {tuple(r) for r in pages.select("retailer", "snapshot_date").distinct().collect()}
    report = lake_jobs.export_csv(spark, sf_small, root=scratch).collect()
    assert {(r["retailer"], r["snapshot_date"]) for r in report} == captured
    files = spark.read.options(**snapshots.CSV_READ_OPTIONS).csv(scratch)
    written = {r["retailer"]: r["count"] for r in files.groupBy("retailer").count().collect()}
    assert len(written) > 1 and sum(written.values()) == sum(r["products"] for r in report)
    tagged = steps.tag_category(spark, sf_small).select("retailer", "category").distinct().count()
    assert tagged >= files.select("retailer", "category").distinct().count() > 1


def test_unreadable_parquet_file_is_listed(spark, scratch):
    rows = spark.createDataFrame([("Tea", "£1.00", "80 Pack", "drinks")],
                                 "product_name string, price string, weight string, category string")
    snapshots.write_snapshot(rows, f"{scratch}/aldi_20240101.parquet", "parquet")
    with open(f"{scratch}/aldi_20240102.parquet", "wb") as broken:  # damaged on purpose
        broken.write(b"PAR1 no parquet at all")
    good, bad = snapshots.read_snapshot_files(spark, scratch)
    assert [r["product_name"] for r in good.collect()] == ["Tea"]
    assert [r["file"] for r in bad.collect()] == ["aldi_20240102.parquet"]


def test_parquet_files_with_damaged_pages_are_listed(spark, scratch):
    table = pa.table({k: [f"{k} {n}" for n in range(20_000)]
                      for k in ("product_name", "price", "weight", "category")})
    for day in (1, 2, 3):
        pq.write_table(table, f"{scratch}/aldi_2024010{day}.parquet", row_group_size=5000)
    for day in (2, 3):  # damaged on purpose: a data page, the footer
        with open(f"{scratch}/aldi_2024010{day}.parquet", "r+b") as file:
            size = file.seek(0, os.SEEK_END)
            file.seek(size * 3 // 5 if day == 2 else size - 300)
            file.write(b"\xff" * (20_000 if day == 2 else 280))
    good, bad = snapshots.read_snapshot_files(spark, scratch)
    whole = good.where("file = 'aldi_20240101.parquet'").select("product_name").collect()
    assert len(whole) == 20_000
    assert sorted(r["file"] for r in bad.collect()) == ["aldi_20240102.parquet", "aldi_20240103.parquet"]


def test_refreshed_lake_holds_only_product_rows(spark, scratch):
    base, path = os.path.join(scratch, "tables"), os.path.join(scratch, "pages lake")
    day, next_day = dt.date(2025, 1, 1), dt.date(2025, 1, 2)

    def captured(rows):
        spark.createDataFrame(rows, schemas.TABLES["page_snapshots"]).write.mode(
            "overwrite").parquet(tables.table_path(base, "page_snapshots"))

    def capture(page_id, date, html):
        return (page_id, "tesco", "bakery", 1, "u", date, dt.datetime(2025, 1, page_id), html)

    spark.createDataFrame([("tesco", "bakery", True)], "retailer string, category string, enabled boolean"
                          ).write.parquet(tables.table_path(base, "tracked_categories"))
    spark.createDataFrame([], schemas.TABLES["brand_list"]).write.parquet(
        tables.table_path(base, "brand_list"))
    captured([capture(1, day, TESCO_PAGE), capture(2, next_day, TESCO_PAGE)])
    expected = lake_jobs.tables.page_snapshots(spark, base).transform(
        extract.extract_products).where(F.col("snapshot_date") == next_day).count()
    report = lake_jobs.daily_refresh(spark, base, path=path).collect()
    assert [(r.retailer, r.products) for r in report] == [("tesco", expected)]
    lake_jobs.backfill_snapshots(spark, base, path=path)
    plain = spark.read.parquet(path)
    assert plain.count() == 2 * expected
    assert plain.where("product_name is null").count() == 0
    # The later capture of the second day failed, so that day has no products.
    captured([capture(1, day, TESCO_PAGE), capture(2, next_day, None)])
    lake_jobs.backfill_snapshots(spark, base, path=path)
    assert [r[0] for r in spark.read.parquet(path).select("snapshot_date").distinct().collect()] == [day]


def test_files_without_rows_take_no_job_each(spark, scratch):
    rows = spark.createDataFrame([("a_20240101.csv", "Beans", 1)], "_path string, product_name string, n int")

    def jobs(count):
        formats = {"a_20240101.csv": "csv"} | {f"b{i}_20240101.csv": "csv" for i in range(count)}
        root, group = f"{scratch}/{count}", f"empty-files-{count}"
        spark.sparkContext.setJobGroup(group, group)
        snapshots.write_files(rows, formats, root, order=["n"], fields=["product_name"])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert all(open(f"{root}/b{i}_20240101.csv").read() == "product_name\n" for i in range(count))
        assert open(f"{root}/a_20240101.csv").read() == "product_name\nBeans\n"
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert 0 < jobs(2) == jobs(9)
