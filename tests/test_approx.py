"""Sampling and approximate aggregates against exact values and stated bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from pricelake.plans import history, listings
from pricelake.operators import prices
from pricelake.sources import tables


def test_audit_sample_sizes_subset_and_repeatability(spark, sf_mid):
    sample = listings.audit_sample(spark, sf_mid, n=7, seed=3).cache()
    again = listings.audit_sample(spark, sf_mid, n=7, seed=3)
    rows = tables.listing_rows(spark, sf_mid).join(
        tables.scrape_runs(spark, sf_mid).select("run_id", "retailer", "snapshot_date"),
        "run_id", "left")
    sizes = {(r.retailer, r.category): r[2] for r in
             rows.groupBy("retailer", "category").count().collect()}
    got = {(r.retailer, r.category): r[2] for r in
           sample.groupBy("retailer", "category").count().collect()}
    assert got == {k: min(7, v) for k, v in sizes.items()}
    cols = sample.columns
    assert sample.select(*cols).exceptAll(rows.select(*cols)).count() == 0
    assert Counter(map(tuple, sample.collect())) == Counter(map(tuple, again.collect()))


def _daily(spark, base):
    return prices.daily_prices(tables.listing_rows(spark, base), tables.scrape_runs(spark, base))


def test_distinct_products_within_five_percent(spark, sf_mid):
    exact = {(r.retailer, r.month): r.n for r in _daily(spark, sf_mid)
             .withColumn("month", F.trunc("snapshot_date", "month"))
             .groupBy("retailer", "month").agg(F.count_distinct("name", "pack").alias("n"))
             .collect()}
    got = {(r.retailer, r.month): r.distinct_products
           for r in history.approx_distinct_products(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= math.ceil(0.05 * v) for k, v in exact.items())


def test_price_quantiles_within_rank_error(spark, sf_mid):
    values = {}
    for r in _daily(spark, sf_mid).select("retailer", "category", "price").collect():
        values.setdefault((r.retailer, r.category), []).append(r.price)
    for r in history.approx_price_quantiles(spark, sf_mid).collect():
        xs = sorted(values[(r.retailer, r.category)])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_brands_within_bounds(spark, sf_mid):
    from pricelake.functions import brands
    from pricelake.operators import listings as listing_ops
    pattern = brands.brand_pattern(tables.brand_list(spark, sf_mid))
    matched = listing_ops.matched_brands(tables.listing_rows(spark, sf_mid), pattern).join(
        tables.scrape_runs(spark, sf_mid).select("run_id", "retailer"), "run_id")
    exact = {}
    for r in (matched.where(F.col("brand").isNotNull())
              .groupBy("retailer", "brand").count().collect()):
        exact.setdefault(r.retailer, {})[r.brand] = r[2]
    got = {}
    for r in listings.approx_top_brands(spark, sf_mid).collect():
        got.setdefault(r.retailer, {})[r.brand] = r.listings
    for retailer, counts in exact.items():
        total = sum(counts.values())
        c10 = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
        reported = got.get(retailer, {})
        assert len(reported) <= 10
        for brand, n in reported.items():
            assert abs(n - counts[brand]) <= 0.01 * total
        for brand, n in counts.items():
            if n > c10 + 0.02 * total:
                assert brand in reported
            if n < c10 - 0.02 * total:
                assert brand not in reported
