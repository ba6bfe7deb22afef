"""Product lookup reads little of the lake; period figures keep their error bounds."""

import datetime as dt
import math
import os
import random

import pytest

from pricelake.operators import prices, summaries
from pricelake.plans import lake as lake_jobs
from pricelake.sinks import lake
from pricelake.sources import tables


def scanned_rows(df):
    """Rows that the file scans of an executed plan gave."""
    def visit(plan):
        children = plan.children()
        below = sum(visit(children.apply(k)) for k in range(children.size()))
        if "Scan" in plan.nodeName() and plan.metrics().contains("numOutputRows"):
            return below + plan.metrics().apply("numOutputRows").value()
        return below
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return visit(plan)


def test_lookup_skips_most_of_the_lake(spark, scratch):
    days = [dt.date(2025, 1, d) for d in range(1, 6)]
    rows = [("aldi", day, f"Product {k:05d}", f"product {k:05d}") for day in days for k in range(4000)]
    rows.append(("aldi", days[2], "Rare Tea", "rare tea"))
    path = os.path.join(scratch, "lake")
    lake.write_partitions(spark.createDataFrame(
        rows, "retailer string, snapshot_date date, product_name string, name_key string"), path)
    rare = lake.product_lookup(spark, path, ["rare tea", "no such product"])
    assert [r["product_name"] for r in rare.collect()] == ["Rare Tea"]
    assert scanned_rows(rare) <= 1000
    common = lake.product_lookup(spark, path, ["product 00007"])
    assert common.count() == 5 and scanned_rows(common) <= 5 * 1000
    assert lake.product_lookup(spark, path, []).count() == 0


def test_lookup_by_given_names(spark, sf_small, scratch):
    path = os.path.join(scratch, "lake")
    lake_jobs.write_partitioned_lake(spark, sf_small, path)
    name = lake.read_lake(spark, path).where("length(product_name) > 3").first()["product_name"]
    got = lake_jobs.product_lookup(spark, sf_small, names=[f"  {name.upper()} ", name, "", None, "7 up"], path=path)
    want = lake.read_lake(spark, path).where(lake.F.lower("product_name") == name.lower())
    assert got.count() == want.count() > 0


def check_figures(daily_rows, figures):
    for f in figures:
        rows = [r for r in daily_rows if r[0] == f["retailer"] and f["date_from"] <= r[3] <= f["date_to"]]
        found = sorted(r[5] for r in rows)
        products = len({r[1:3] for r in rows})
        assert f["observations"] == len(rows) > 0
        assert abs(f["products"] - products) <= math.ceil(0.05 * products)
        for name, q in summaries.QUANTILES.items():
            wanted, slack = math.ceil(q * len(found)), 0.01 * len(found) + 1
            places = [k for k, price in enumerate(found, 1) if price == f[name]]
            assert places and places[0] - slack <= wanted <= places[-1] + slack


def test_period_figures_keep_their_bounds(spark, sf_mid):
    daily = prices.daily_prices(tables.listing_rows(spark, sf_mid), tables.scrape_runs(spark, sf_mid)).cache()
    stored = summaries.daily_summaries(daily)
    rows = [tuple(r) for r in daily.collect()]
    periods = [(dt.date(2024, 2, 3), dt.date(2025, 9, 9)), (dt.date(2024, 1, 1), dt.date(2024, 1, 9)),
               (dt.date(1999, 1, 1), dt.date(1999, 1, 2))]
    check_figures(rows, summaries.period_figures(stored, periods).collect())
    usual = summaries.period_figures(stored).collect()
    check_figures(rows, usual)
    assert (dt.date(2024, 4, 1), dt.date(2024, 6, 30)) in {(r["date_from"], r["date_to"]) for r in usual}


def test_late_rows_renew_only_their_own_dates(spark, scratch):
    pick = random.Random(6)
    rows = [("aldi", f"p{k}", "", dt.date(2025, 1, 1 + k % 20), "c", pick.choice([1.0, 2.5, 4.0])) for k in range(400)]
    schema = "retailer string, name string, pack string, snapshot_date date, category string, price double"
    table = summaries.summary_table(spark, scratch)
    summaries.renew_summaries(table, spark.createDataFrame(rows, schema))
    late = [r for r in rows if r[3].day != 3] + [("aldi", "late", "", dt.date(2025, 1, 9), "c", 9.0)]
    version = summaries.renew_summaries(table, spark.createDataFrame(late, schema))
    assert [r["snapshot_date"].day for r in table.version(version).collect()] == [9]
    figures = summaries.period_figures(table.read()).collect()
    check_figures(late, figures)
    assert len(figures) == 2


@pytest.mark.parametrize("folder", ["odd"])
def test_figures_of_odd_rows(spark, data_root, folder):
    from pricelake.plans import history
    assert history.period_figures(spark, os.path.join(data_root, folder)).count() > 0
