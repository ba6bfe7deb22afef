"""Daily summaries that answer questions about any period.

A summary holds what one retailer's daily prices of one date come to: their
number, a HyperLogLog sketch of the products and a KLL sketch of the prices.
Sketches of several dates can be merged without reading the prices again, and
their error doesn't grow with the number of dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sinks.versions import VersionedTable

DAY = ("retailer", "snapshot_date")
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# Standard errors: 0.8 % of the distinct products, about 0.3 % of a price's rank.
HLL_LG_K = 14
KLL_K = 1000


def summary_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/daily_summaries", DAY, DAY)


def _content() -> list:
    """Number and fingerprint of a day's prices, which tell whether they changed."""
    return [F.count("*").alias("observations"),
            F.bit_xor(F.xxhash64("name", "pack", "price")).alias("fingerprint")]


def daily_summaries(daily: DataFrame) -> DataFrame:
    """One summary per retailer and date of ``daily``."""
    return daily.groupBy(*DAY).agg(
        *_content(), F.hll_sketch_agg(F.xxhash64("name", "pack"), HLL_LG_K).alias("products"),
        F.kll_sketch_agg_double("price", KLL_K).alias("prices"))


def renew_summaries(table: VersionedTable, daily: DataFrame) -> int:
    """Bring the stored summaries to ``daily``, writing only dates that changed."""
    known = table.read()
    if known is None:
        return table.write(daily_summaries(daily))
    now = daily.groupBy(*DAY).agg(*_content())
    changed = now.join(known.select(now.columns), now.columns, "left_anti").select(*DAY)
    gone = known.join(now, list(DAY), "left_anti")
    return table.write(daily_summaries(daily.join(changed, list(DAY), "left_semi")), gone=gone)


def calendar_periods(date: F.Column) -> F.Column:
    """The quarter and the year of a date, as first and last day."""
    def period(unit: str, months: int) -> F.Column:
        first = F.trunc(date, unit)
        return F.struct(first.alias("date_from"), F.date_sub(F.add_months(first, months), 1).alias("date_to"))
    return F.array(period("quarter", 3), period("year", 12))


def period_figures(summaries: DataFrame,
                   periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Observations, distinct products and price quantiles per retailer and period.

    Only summaries are read.  ``periods`` are pairs of first and last day, by
    default every quarter and year; those without a summary give no row.
    """
    date = F.col("snapshot_date")
    if periods is None:
        of_date = calendar_periods(date)
    else:
        every = F.array(*(F.struct(F.lit(a).alias("date_from"), F.lit(b).alias("date_to"))
                          for a, b in sorted(set(periods))))
        of_date = F.filter(every, lambda p: date.between(p["date_from"], p["date_to"]))
    merged = (summaries.withColumn("period", F.explode(of_date))
              .groupBy("retailer", "period.date_from", "period.date_to")
              .agg(F.sum("observations").alias("observations"),
                   F.hll_sketch_estimate(F.hll_union_agg("products")).alias("products"),
                   F.kll_merge_agg_double("prices").alias("prices")))
    quantiles = (F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in QUANTILES.items())
    return merged.select("retailer", "date_from", "date_to", "observations", "products", *quantiles)
