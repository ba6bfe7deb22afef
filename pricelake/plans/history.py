"""Price-history jobs, all built on one daily price per product and date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import listings, prices, rivals, summaries
from pricelake.session import new_work_dir
from pricelake.sinks.versions import VersionedTable
from pricelake.sources import tables


def _daily(spark: SparkSession, base: str) -> DataFrame:
    return prices.daily_prices(tables.listing_rows(spark, base),
                               tables.scrape_runs(spark, base))


def daily_prices(spark: SparkSession, base: str) -> DataFrame:
    """One price per product and snapshot date (latest run of the day)."""
    return _daily(spark, base)


def price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a product's price from its previous observed date."""
    return prices.price_changes(_daily(spark, base))


def _alerts(spark: SparkSession, base: str) -> DataFrame:
    changes = prices.price_changes(_daily(spark, base), keep_category=True)
    return prices.price_change_alerts(changes, tables.alert_rules(spark, base))


def alert_sink(spark: SparkSession, root: str) -> VersionedTable:
    """Delivered alerts, keyed by rule and change."""
    key = ("rule_id", *prices.PRODUCT, "snapshot_date")
    return VersionedTable(spark, f"{root}/alerts", key, key)


def digest_sink(spark: SparkSession, root: str) -> VersionedTable:
    """Delivered notifications, keyed by rule and day."""
    key = ("rule_id", "snapshot_date")
    return VersionedTable(spark, f"{root}/digests", key, key)


def price_change_alerts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Price changes that trip an active alert rule, delivered to a keyed sink.

    A run with the ``root`` of an earlier one delivers only alerts that are new
    or changed; returned is all that the sink holds.
    """
    sink = alert_sink(spark, root or new_work_dir(spark, "alerts"))
    sink.deliver(_alerts(spark, base))
    return sink.read()


def price_alert_digest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One notification per alert rule and day, each delivered once."""
    sink = digest_sink(spark, root or new_work_dir(spark, "digests"))
    sink.deliver(prices.price_alert_digest(_alerts(spark, base)))
    return sink.read()


def inflation_index(spark: SparkSession, base: str) -> DataFrame:
    """Chained monthly price index per retailer."""
    return prices.inflation_index(_daily(spark, base))


def category_inflation_index(spark: SparkSession, base: str) -> DataFrame:
    """Chained monthly price index per retailer and category.

    A product counts in the category of its daily price row, so a product
    listed under two categories contributes to both.
    """
    return prices.inflation_index(_daily(spark, base), by=("retailer", "category"))


def cross_retailer_comparison(spark: SparkSession, base: str) -> DataFrame:
    """The same product at two retailers on one date."""
    return prices.cross_retailer_comparison(_daily(spark, base))


def retailer_price_gap(spark: SparkSession, base: str) -> DataFrame:
    """Monthly geometric mean price ratio per retailer pair."""
    return prices.retailer_price_gap(prices.cross_retailer_comparison(_daily(spark, base)))


def daily_category_stats(spark: SparkSession, base: str) -> DataFrame:
    """Products and price spread per retailer, category and date."""
    return prices.daily_category_stats(_daily(spark, base))


def top_price_increases(spark: SparkSession, base: str) -> DataFrame:
    """The 20 largest first-to-last price rises per retailer."""
    return prices.top_price_increases(_daily(spark, base))


def new_and_delisted(spark: SparkSession, base: str) -> DataFrame:
    """Products entering or leaving a category between observed dates."""
    return prices.new_and_delisted(_daily(spark, base))


def price_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Prices far from their category's typical price that day."""
    return prices.price_outliers(_daily(spark, base))


def price_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Observed days, changes, range and variation per product."""
    return prices.price_volatility(_daily(spark, base))


def weekly_price_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Lowest, highest and last price per product and ISO week."""
    return prices.weekly_price_rollup(_daily(spark, base))


def monthly_category_prices(spark: SparkSession, base: str) -> DataFrame:
    """Monthly median and mean price per retailer and category."""
    return prices.monthly_category_prices(_daily(spark, base))


def price_change_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Share of products whose price changed, per retailer and month."""
    daily = _daily(spark, base)
    return prices.price_change_frequency(daily, prices.price_changes(daily))


def category_price_rank(spark: SparkSession, base: str) -> DataFrame:
    """Percentile rank and tier of each price within category and date."""
    return prices.category_price_rank(_daily(spark, base))


def price_trend_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares price trend per product."""
    return prices.price_trend_fit(_daily(spark, base))


def assortment_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Products in common per month and retailer pair."""
    return prices.assortment_overlap(_daily(spark, base))


def price_panel_fill(spark: SparkSession, base: str) -> DataFrame:
    """Product-by-date panel with the last known price carried forward."""
    return prices.price_panel_fill(_daily(spark, base))


def rerun_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Products priced differently by reruns on one date."""
    return prices.rerun_conflicts(tables.listing_rows(spark, base),
                                  tables.scrape_runs(spark, base))


def approx_distinct_products(spark: SparkSession, base: str) -> DataFrame:
    """Distinct products per retailer and month, by HyperLogLog++."""
    return listings.approx_distinct_products(_daily(spark, base))


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Price quartiles and 90th percentile per retailer and category."""
    return listings.approx_price_quantiles(_daily(spark, base))


def price_ladder(spark: SparkSession, base: str) -> DataFrame:
    """Products per price band per retailer, category and date."""
    return prices.price_ladder(_daily(spark, base))


def staple_basket(daily: DataFrame, size: int = 5) -> DataFrame:
    """A basket of staples: the keys sold on the most retailer-dates.

    Only keys sold by more than one retailer qualify, so the basket can be
    priced at several retailers; ties go to the smaller key.
    """
    keyed = daily.select("retailer", "snapshot_date", F.lower("name").alias("name_key"),
                         F.lower("pack").alias("pack_key"))
    return (keyed.groupBy("name_key", "pack_key")
            .agg(F.count_distinct("retailer").alias("retailers"),
                 F.count("*").alias("seen"))
            .where(F.col("retailers") > 1)
            .orderBy(F.col("seen").desc(), "name_key", "pack_key")
            .limit(size).select("name_key", "pack_key"))


def basket_cost(spark: SparkSession, base: str,
                basket: list[tuple[str, str]] | None = None) -> DataFrame:
    """Cost of a basket at each retailer and date.

    ``basket`` lists (name, pack) pairs; by default the staples basket is
    derived from the data.
    """
    daily = _daily(spark, base)
    if basket:
        items = spark.createDataFrame([(n.lower(), p.lower()) for n, p in basket],
                                      "name_key string, pack_key string")
    else:
        items = staple_basket(daily).cache()
    return prices.basket_cost(daily, items)


def basket_cost_default(spark: SparkSession, base: str) -> DataFrame:
    """Cost of the hand-kept staples basket at each retailer and date."""
    return prices.basket_cost(_daily(spark, base), prices.basket_keys(tables.staples_basket(spark, base)))


def period_figures(spark: SparkSession, base: str,
                   periods: list[tuple[dt.date, dt.date]] | None = None,
                   root: str | None = None) -> DataFrame:
    """Distinct products and price quantiles of any period, from daily summaries.

    The summaries under ``root`` are first brought up to date; only dates whose
    prices changed are summed up again.
    """
    table = summaries.summary_table(spark, root or new_work_dir(spark, "summaries"))
    summaries.renew_summaries(table, _daily(spark, base))
    return summaries.period_figures(table.read(), periods)


def price_followers(spark: SparkSession, base: str) -> DataFrame:
    """Which retailer moves prices first, and how soon others follow."""
    return rivals.price_followers(_daily(spark, base))
