"""Versioned tables: newest wins, reruns deliver nothing twice, small writes stay small."""

import datetime as dt
import os

import pytest

from pricelake import schemas
from pricelake.operators import history
from pricelake.plans import history as price_jobs
from pricelake.sinks.versions import VersionedTable
from pricelake.sources import tables

SCHEMA = "k long, part long, v string"


@pytest.fixture
def table(spark, scratch):
    return VersionedTable(spark, os.path.join(scratch, "t"), ("k",), ("k",), 4)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_version_of_an_entity_wins(spark, table):
    assert table.read() is None
    table.write(spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")], SCHEMA))
    table.write(spark.createDataFrame([(1, 1, "new")], SCHEMA), gone=spark.createDataFrame([(3,)], "k long"))
    assert rows(table.read()) == [(1, 1, "new"), (2, 1, "c")]
    bucket = spark.createDataFrame([(2,)], "k long").select(table.bucket()).first()[0]
    assert (2, 1, "c") in rows(table.read([bucket]))
    table.fold()
    table.write(spark.createDataFrame([(3, 1, "back")], SCHEMA))
    assert rows(table.read()) == [(1, 1, "new"), (2, 1, "c"), (3, 1, "back")]


def test_unfinished_and_repeated_writes_count_once(spark, table):
    one, two = (spark.createDataFrame([(1, 1, v)], SCHEMA) for v in "ab")
    table.write(one, version=0)
    table.write(two, version=1)
    os.remove(f"{table.path}/version=1/_SUCCESS")
    assert rows(table.read()) == [(1, 1, "a")]
    assert table.next_version() == 1
    table.write(two, version=1)
    table.write(two, version=1)
    assert rows(table.all_versions().select("v")) == [("a",), ("b",)]


def test_delivery_returns_only_what_is_new(spark, table):
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, None), (3, 2, "c")], SCHEMA)
    assert table.deliver(first).count() == 3
    assert table.deliver(first).count() == 0
    second = spark.createDataFrame([(1, 1, "a"), (2, 1, "late")], SCHEMA)
    day = spark.createDataFrame([(1,)], "part long")
    assert rows(table.deliver(second, covered=day)) == [(2, 1, "late")]
    assert rows(table.read()) == [(1, 1, "a"), (2, 1, "late"), (3, 2, "c")]
    table.deliver(second)
    assert rows(table.read()) == [(1, 1, "a"), (2, 1, "late")]


def test_a_small_merge_writes_only_its_products(spark, scratch):
    columns = "retailer string, name string, pack string, snapshot_date date, category string, price double"
    days = [dt.date(2025, 1, d) for d in range(1, 11)]
    daily = spark.createDataFrame([("aldi", f"p{k}", "", d, "c", 1.0) for k in range(200) for d in days], columns)
    history.merge_daily(spark, scratch, daily)
    one = spark.createDataFrame([("aldi", "p7", "", dt.date(2025, 1, 11), "c", 2.0)], columns)
    version = history.merge_daily(spark, scratch, one)
    assert history.table(spark, scratch, "observations").version(version).count() == 1
    assert rows(history.table(spark, scratch, "price_history").version(version).select("name", "price")) == [
        ("p7", 1.0), ("p7", 2.0)]
    assert history.read_table(spark, scratch, "price_history").count() == 201


def test_alerts_and_digests_are_delivered_once(spark, scratch):
    base, root = os.path.join(scratch, "tables"), os.path.join(scratch, "sink")

    def listings(prices):
        spark.createDataFrame([(run, "c", 1, 1, name, price, None, None) for run, name, price in prices],
                              schemas.TABLES["listing_rows"]).write.mode("overwrite").parquet(
            tables.table_path(base, "listing_rows"))

    runs = [(k, "aldi", dt.date(2025, 1, k), dt.datetime(2025, 1, k), None, [], 1, "schedule", "p", None, "csv")
            for k in (1, 2, 3)]
    spark.createDataFrame(runs, schemas.TABLES["scrape_runs"]).write.parquet(tables.table_path(base, "scrape_runs"))
    spark.createDataFrame([(1, None, None, 10.0, "both", True)], schemas.TABLES["alert_rules"]).write.parquet(
        tables.table_path(base, "alert_rules"))
    known = [(1, "Tea", "£1.00"), (3, "Tea", "£2.00"), (1, "Jam", "£1.00"), (3, "Jam", "£0.50"), (3, "Rye", "£3")]
    listings(known)
    third = (1, dt.date(2025, 1, 3), 2, 1, 1, 100.0, -50.0, "Tea")
    assert rows(price_jobs.price_alert_digest(spark, base, root)) == [third]
    sink = price_jobs.digest_sink(spark, root)
    assert rows(price_jobs.price_alert_digest(spark, base, root)) == [third]
    assert sink.version(1).count() == 0
    price_jobs.price_change_alerts(spark, base, root)
    # Late rows: tea had already doubled the day before.
    listings([*known, (2, "Tea", "£2.00")])
    assert rows(price_jobs.price_alert_digest(spark, base, root)) == [
        (1, dt.date(2025, 1, 2), 1, 1, 0, 100.0, None, "Tea"), (1, dt.date(2025, 1, 3), 1, 0, 1, None, -50.0, "Jam")]
    alerts = price_jobs.price_change_alerts(spark, base, root)
    assert rows(alerts.select("name", "snapshot_date")) == [("Jam", dt.date(2025, 1, 3)), ("Tea", dt.date(2025, 1, 2))]
    assert [r["name"] for r in price_jobs.alert_sink(spark, root).version(1).collect()] == ["Tea"]
