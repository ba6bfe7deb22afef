"""Learned jobs: category prediction, next-price forecast, price tiers.

All three are written as grouped aggregations, windows and joins, so
training and scoring run on the cluster like any report.  Only the one-dimensional
k-means of price tiers runs in pandas, one (category, unit) group of
distinct products at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.text import collapse_ws, is_blank_name
from pricelake.operators.prices import PRODUCT


# -- category classifier -------------------------------------------------

def _argmax_label(scores: DataFrame, keys: list[str], score: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col("category"))
    return (scores.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
            .drop("rn"))


def name_keys(name) -> list:
    """Ever coarser keys of a product name.

    The exact text; then white space collapsed and lower-cased (scrapers
    differ in blanks and case); then without words holding a digit (pack
    sizes and counts some titles carry).
    """
    normal = F.lower(collapse_ws(name))
    core = F.trim(F.regexp_replace(F.regexp_replace(normal, r"\S*\d\S*", " "), r"\s+", " "))
    return [name, normal, core]


def category_classifier(rows: DataFrame, cutoff: str = "2025-07-01") -> DataFrame:
    """Predict the category of test listings from retailer and product name.

    ``rows`` are listing rows with their run's retailer and snapshot_date.
    A name takes the most frequent training label (ties: alphabetical) of
    the first of its keys (:func:`name_keys`) that training saw for the
    same retailer, else the retailer's most frequent label.  Every step is a
    grouped count and an equi-join, so training scales like any report.
    Returns one prediction per distinct test (retailer, product_name).
    """
    labelled = rows.where(~is_blank_name(F.col("product_name")) & F.col("category").isNotNull())
    before = F.col("snapshot_date") < F.lit(cutoff).cast("date")
    keys = name_keys(F.col("product_name"))
    key_cols = [f"k{i}" for i in range(len(keys))]
    train = labelled.where(before).select(
        "retailer", "category", *[k.alias(c) for k, c in zip(keys, key_cols)])
    test = (labelled.where(~before).select("retailer", "product_name").distinct()
            .select("retailer", "product_name", *[k.alias(c) for k, c in zip(keys, key_cols)]))
    out = test
    for i, col in enumerate(key_cols):
        best = _argmax_label(train.groupBy("retailer", col, "category")
                             .agg(F.count("*").alias("n")), ["retailer", col], "n")
        out = out.join(best.select("retailer", col, F.col("category").alias(f"p{i}")),
                       ["retailer", col], "left")
    majority = _argmax_label(train.groupBy("retailer", "category").agg(F.count("*").alias("n")),
                             ["retailer"], "n").select("retailer", F.col("category").alias("pm"))
    out = out.join(majority, "retailer", "left")
    guess = F.coalesce(*[F.col(f"p{i}") for i in range(len(key_cols))], F.col("pm"))
    return out.select("retailer", "product_name", guess.alias("predicted_category"))


# -- next-price forecast ---------------------------------------------------

def _history_features(daily: DataFrame) -> DataFrame:
    """Per observation: the last, median-of-3 and mean-of-3 of earlier prices."""
    w = Window.partitionBy(*PRODUCT).orderBy("snapshot_date")
    recent = F.array_sort(F.array_compact(F.array(
        *[F.lag("price", k).over(w) for k in (1, 2, 3)])))
    middle = F.expr("case size(r) when 3 then r[1] when 2 then (r[0] + r[1]) / 2 "
                    "when 1 then r[0] end")
    lag1, lag2 = F.lag("price", 1).over(w), F.lag("price", 2).over(w)
    return (daily.withColumn("i", F.row_number().over(w))
            .withColumn("n", F.count("*").over(Window.partitionBy(*PRODUCT)))
            .withColumn("f_last", lag1)
            .withColumn("f_undip", F.when(lag1 <= 0.85 * lag2, lag2).otherwise(lag1))
            .withColumn("r", recent)
            .withColumn("f_median3", middle)
            .withColumn("f_mean3", F.try_divide(F.aggregate("r", F.lit(0.0), lambda a, x: a + x),
                                                F.size("r")))
            .drop("r"))


METHODS = ("f_last", "f_median3", "f_mean3", "f_undip")


def price_forecast(daily: DataFrame, min_dates: int = 4) -> DataFrame:
    """Forecast each product's held-out last price from its earlier prices.

    Four simple forecasters (last price; median and mean of the last three;
    the price before a cut of 15 % or more, expecting a temporary cut to
    end) are compared per retailer on the last observation before the held-out
    one (so the held-out prices are never used), and each retailer uses the
    one with the lowest mean absolute percentage error there.
    """
    feats = _history_features(daily).where(F.col("n") >= min_dates)
    valid = feats.where(F.col("i") == F.col("n") - 1)
    errors = valid.groupBy("retailer").agg(*[
        F.avg(F.try_divide(F.abs(F.col(m) - F.col("price")), F.col("price"))).alias(m) for m in METHODS])
    choice = errors.select("retailer", F.expr(
        f"stack({len(METHODS)}, " + ", ".join(f"'{m}', {m}" for m in METHODS)
        + ") as (method, mape)"))
    best = _argmax_label(choice.withColumn("neg", -F.col("mape"))
                         .withColumnRenamed("method", "category"), ["retailer"], "neg")
    target = feats.where(F.col("i") == F.col("n")).join(
        best.select("retailer", F.col("category").alias("method")), "retailer", "left")
    forecast = F.coalesce(
        F.when(F.col("method") == "f_median3", F.col("f_median3"))
        .when(F.col("method") == "f_mean3", F.col("f_mean3"))
        .when(F.col("method") == "f_undip", F.col("f_undip")), F.col("f_last"))
    return target.select(*PRODUCT, F.col("snapshot_date").alias("target_date"),
                         forecast.alias("forecast"))


# -- price tiers -------------------------------------------------------------

TIER_SCHEMA = ("retailer string, category string, base_unit string, name string, pack string, "
               "unit_price double, tier int, tier_low double, tier_high double")


def _kmeans_tiers(k: int):
    def fit(pdf):
        import numpy as np

        x = np.log(pdf["unit_price"].to_numpy())
        groups = min(k, len(np.unique(x)))
        centers = np.quantile(x, (np.arange(groups) + 0.5) / groups)
        while True:
            assign = np.argmin(np.abs(x[:, None] - centers[None, :]), axis=1)
            new = np.array([x[assign == j].mean() if (assign == j).any() else centers[j]
                            for j in range(groups)])
            if np.allclose(new, centers):
                break
            centers = new
        order = np.argsort(centers)
        rank = np.empty_like(order)
        rank[order] = np.arange(groups)
        assign = rank[np.argmin(np.abs(x[:, None] - centers[None, :]), axis=1)]
        out = pdf[["retailer", "category", "base_unit", "name", "pack", "unit_price"]].copy()
        out["tier"] = assign + 1
        low = out.groupby("tier")["unit_price"].transform("min")
        high = out.groupby("tier")["unit_price"].transform("max")
        out["tier_low"], out["tier_high"] = low, high
        return out
    return fit


def price_tiers(unit_prices: DataFrame, k: int = 3) -> DataFrame:
    """Cluster each category's products into ``k`` tiers by unit price.

    ``unit_prices`` holds one row per product (retailer, name, pack) with
    category, base_unit and unit_price.  Products of all retailers in a
    category and base unit share one log-scale k-means, so tiers compare
    own-label and premium ranges across retailers.
    """
    return (unit_prices.where(F.col("unit_price") > 0)
            .groupBy("category", "base_unit")
            .applyInPandas(_kmeans_tiers(k), TIER_SCHEMA))
