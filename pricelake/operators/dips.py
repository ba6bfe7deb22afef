"""Temporary price cuts found by a sequential scan of each product's history.

Whether a drop starts a dip depends on whether an earlier dip is still
open, which a window expression cannot carry.  Rows are hash-partitioned by
product and sorted by date, then one ``mapInPandas`` pass walks each
partition once with a tiny per-product state; a product's history is never
gathered into a single object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.prices import PRODUCT

DIP_SCHEMA = ("retailer string, name string, pack string, start_date date, end_date date, "
              "before_price double, dip_price double, days int")


def _dip_scanner(drop_pct: int, max_days: int):
    def scan(batches):
        import pandas as pd

        key, prev_pence, dip = None, None, None
        for pdf in batches:
            out = []
            rows = zip(pdf["retailer"], pdf["name"], pdf["pack"], pdf["snapshot_date"],
                       pdf["pence"])
            for retailer, name, pack, day, pence in rows:
                if (retailer, name, pack) != key:
                    key, prev_pence, dip = (retailer, name, pack), None, None
                if dip is None:
                    if prev_pence is not None and pence * 100 <= drop_pct * prev_pence:
                        dip = [day, prev_pence, pence]
                elif pence >= dip[1]:
                    if (day - dip[0]).days <= max_days:
                        out.append((retailer, name, pack, dip[0], day, dip[1] / 100.0,
                                    dip[2] / 100.0, (day - dip[0]).days))
                    dip = None
                else:
                    dip[2] = min(dip[2], pence)
                prev_pence = pence
            yield pd.DataFrame(out, columns=["retailer", "name", "pack", "start_date",
                                             "end_date", "before_price", "dip_price", "days"])
    return scan


def promo_dips(daily: DataFrame, max_ratio_pct: int = 85, max_days: int = 28) -> DataFrame:
    """Drops to at most ``max_ratio_pct`` % that recover within ``max_days``."""
    pence = daily.select(*PRODUCT, "snapshot_date",
                         F.round(F.col("price") * 100).cast("long").alias("pence"))
    ordered = (pence.repartition(*PRODUCT)
               .sortWithinPartitions(*PRODUCT, "snapshot_date"))
    return ordered.mapInPandas(_dip_scanner(max_ratio_pct, max_days), DIP_SCHEMA)


def promo_calendar(dips: DataFrame) -> DataFrame:
    """Per retailer and ISO week: products inside a dip and its mean depth.

    A dip covers its start date up to the day before it ends; it counts in
    every week it overlaps.  depth is 1 - dip_price / before_price.
    """
    monday = F.date_sub(F.col("start_date"), (F.dayofweek("start_date") + 5) % 7)
    last = F.date_sub(F.col("end_date"), 1)
    last_monday = F.date_sub(last, (F.dayofweek(last) + 5) % 7)
    weeks = dips.select(*PRODUCT, (1 - F.col("dip_price") / F.col("before_price")).alias("depth"),
                        F.explode(F.sequence(monday, last_monday, F.expr("interval 7 days")))
                        .alias("week_start"))
    return (weeks.groupBy("retailer", "week_start")
            .agg(F.count_distinct("name", "pack").alias("products"),
                 F.count("*").alias("dips"), F.avg("depth").alias("mean_depth")))
