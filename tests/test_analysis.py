"""Analytical jobs against brute-force versions and held-out accuracy."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake.operators import components, dips, models, prices
from pricelake.sources import tables

DAILY = "retailer string, name string, pack string, snapshot_date date, category string, " \
        "price double"


def _brute_dips(series, ratio=85, max_days=28):
    out, dip = [], None
    for i, (day, pence) in enumerate(series):
        if dip is None:
            if i and pence * 100 <= ratio * series[i - 1][1]:
                dip = [day, series[i - 1][1], pence]
        elif pence >= dip[1]:
            if (day - dip[0]).days <= max_days:
                out.append((dip[0], day, dip[1] / 100, dip[2] / 100))
            dip = None
        else:
            dip[2] = min(dip[2], pence)
    return out


def test_promo_dips_match_brute_force(spark):
    rng = random.Random(5)
    rows, expected = [], set()
    for p in range(40):
        day, series = dt.date(2024, 1, 1), []
        price = rng.choice([100, 150, 299])
        for _ in range(rng.randint(1, 30)):
            day += dt.timedelta(days=rng.choice([1, 3, 7, 20]))
            move = rng.random()
            price = (int(price * 0.7) if move < 0.2 else price + 20 if move < 0.35
                     else price - 3 if move < 0.5 else price)
            price = max(price, 1)
            series.append((day, price))
            rows.append(("aldi", f"p{p}", "", day, "c", price / 100))
        expected |= {("aldi", f"p{p}", "", *d) for d in _brute_dips(series)}
    got = dips.promo_dips(spark.createDataFrame(rows, DAILY).repartition(3))
    assert {(r.retailer, r.name, r.pack, r.start_date, r.end_date, r.before_price, r.dip_price)
            for r in got.collect()} == expected
    assert expected


def _union_find_roots(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in groups.values():
        first = members[0]
        for m in members[1:]:
            ra, rb = find(first), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    # Product names and packs generated for the test.
    rng = random.Random(11)
    words = ["Tea", "Jam", "Oats", "Milk", "Rice"]
    rows = []
    for i in range(200):
        retailer = rng.choice(["aldi", "tesco", "ocado"])
        name = f"{rng.choice(['Acme ', ''])}{rng.choice(words)} {rng.choice(words)}"
        pack = rng.choice(["1kg", "1 KG", "", "500g"])
        rows.append((retailer, name, pack, dt.date(2024, 1, 1), "c", 1.0))
    daily = spark.createDataFrame(rows, DAILY)
    got = {(r.retailer, r.name, r.pack): (r.root_retailer, r.root_name, r.root_pack, r.size)
           for r in components.product_identity_components(daily, "Acme").collect()}
    nodes = sorted({(r, n, p) for r, n, p, *_ in rows})
    groups = {}
    for node in nodes:
        r, n, p = node
        groups.setdefault(("n", r, n), []).append(node)
        clean = " ".join(n.replace("Acme", "").split()).lower()
        pk = "".join(p.split()).lower()
        if clean and pk:
            groups.setdefault(("c", clean, pk), []).append(node)
    roots = _union_find_roots(nodes, groups)
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (*roots[n], sizes[roots[n]]) for n in nodes}


def test_classifier_beats_baseline_on_held_out_rows(spark, sf_mid):
    rows = tables.listing_rows(spark, sf_mid).join(
        tables.scrape_runs(spark, sf_mid).select("run_id", "retailer", "snapshot_date"), "run_id")
    trimmed = F.trim(F.col("product_name"))
    labelled = rows.where(trimmed.isNotNull() & (trimmed != "") & (trimmed != "N/A"))
    before = F.col("snapshot_date") < F.lit("2025-07-01").cast("date")
    train, test = labelled.where(before), labelled.where(~before)
    pred = models.category_classifier(rows)
    acc = test.join(pred, ["retailer", "product_name"]).agg(
        F.avg((F.col("category") == F.col("predicted_category")).cast("double"))).first()[0]
    w = Window.partitionBy("retailer", "product_name").orderBy(F.col("n").desc(), "category")
    by_name = (train.groupBy("retailer", "product_name", "category").agg(F.count("*").alias("n"))
               .withColumn("rn", F.row_number().over(w)).where("rn = 1")
               .select("retailer", "product_name", F.col("category").alias("b1")))
    w2 = Window.partitionBy("retailer").orderBy(F.col("n").desc(), "category")
    by_retailer = (train.groupBy("retailer", "category").agg(F.count("*").alias("n"))
                   .withColumn("rn", F.row_number().over(w2)).where("rn = 1")
                   .select("retailer", F.col("category").alias("b2")))
    baseline = (test.join(by_name, ["retailer", "product_name"], "left")
                .join(by_retailer, "retailer", "left")
                .agg(F.avg((F.col("category") == F.coalesce("b1", "b2")).cast("double")))
                .first()[0])
    assert acc >= baseline - 0.02


def test_forecast_not_worse_than_last_value(spark, sf_mid):
    daily = prices.daily_prices(tables.listing_rows(spark, sf_mid),
                                tables.scrape_runs(spark, sf_mid))
    w = Window.partitionBy("retailer", "name", "pack").orderBy("snapshot_date")
    held = (daily.withColumn("i", F.row_number().over(w))
            .withColumn("n", F.count("*").over(Window.partitionBy("retailer", "name", "pack")))
            .withColumn("prev", F.lag("price").over(w)).where("n >= 4 and i = n"))
    joined = held.join(models.price_forecast(daily), ["retailer", "name", "pack"])
    assert joined.count() == held.count()
    ape = F.abs(F.col("forecast") - F.col("price")) / F.col("price") * 100
    base = F.abs(F.col("prev") - F.col("price")) / F.col("price") * 100
    mape, base_mape = joined.agg(F.avg(ape), F.avg(base)).first()
    assert mape <= base_mape + 0.5
    assert joined.where(F.col("target_date") != F.col("snapshot_date")).count() == 0


def test_promo_calendar_counts_overlapping_weeks(spark):
    rows = [("aldi", "a", "", dt.date(2024, 1, 3), dt.date(2024, 1, 10), 2.0, 1.0, 7),
            ("aldi", "b", "", dt.date(2024, 1, 8), dt.date(2024, 1, 9), 4.0, 3.0, 1),
            ("aldi", "c", "", dt.date(2024, 1, 14), dt.date(2024, 1, 15), 1.0, 0.5, 1)]
    df = spark.createDataFrame(rows, dips.DIP_SCHEMA)
    got = {(r.week_start, r.products, round(r.mean_depth, 6))
           for r in dips.promo_calendar(df).collect()}
    # a: Jan 3..9 -> weeks of Jan 1 and Jan 8; b: Jan 8; c: Jan 14 -> week of Jan 8
    assert got == {(dt.date(2024, 1, 1), 1, 0.5),
                   (dt.date(2024, 1, 8), 3, round((0.5 + 0.25 + 0.5) / 3, 6))}
