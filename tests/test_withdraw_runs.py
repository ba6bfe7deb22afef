"""Withdrawing runs one by one leaves what withdrawing them together leaves."""

import os

from pyspark.sql import functions as F

from pricelake.operators import history, prices
from pricelake.plans import lake as lake_jobs
from pricelake.sinks import lake
from pricelake.sources import tables


def state(spark, root):
    rows = lake.read_lake(spark, f"{root}/lake").collect()
    return sorted(map(str, rows)), sorted(map(str, history.read_table(spark, root, "observations").collect()))


def test_order_and_repeats_do_not_matter(spark, sf_small, scratch):
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    runs = tables.scrape_runs(spark, sf_small)
    listing = tables.listing_rows(spark, sf_small)
    ids = [r["run_id"] for r in runs.join(listing, "run_id", "left_semi").orderBy("run_id").limit(3).collect()]
    changed = lake_jobs.withdraw_runs(spark, sf_small, run_ids=[*ids, ids[0], -5], root=one)
    assert changed.count() > 0
    assert lake_jobs.withdraw_runs(spark, sf_small, run_ids=ids, root=one).count() == 0
    for run_id in reversed(ids):
        lake_jobs.withdraw_runs(spark, sf_small, run_ids=[run_id], root=two)
    assert state(spark, one) == state(spark, two)
    left = runs.where(~runs["run_id"].isin(ids))
    want = prices.daily_prices(listing, left)
    got = history.read_table(spark, one, "observations").select(want.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert lake.read_lake(spark, f"{one}/lake").where(F.col("run_id").isin(ids)).count() == 0
