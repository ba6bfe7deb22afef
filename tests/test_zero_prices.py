"""A free product must not stop the price reports."""

import datetime

from pricelake.operators import prices


def daily(spark, values):
    day = datetime.date(2024, 1, 1)
    return spark.createDataFrame(
        [("aldi", "tea", "80 Pack", "drinks", day + datetime.timedelta(days=20 * k), float(v))
         for k, v in enumerate(values)],
        "retailer string, name string, pack string, category string, snapshot_date date, price double")


def test_change_from_zero_is_kept_without_a_percentage(spark):
    rows = prices.price_changes(daily(spark, [0, 2, 1])).orderBy("snapshot_date").collect()
    assert [(r["prev_price"], r["price"], r["change_pct"]) for r in rows] == [
        (0.0, 2.0, None), (2.0, 1.0, -50.0)]


def test_reports_run_over_free_products(spark):
    table = daily(spark, [0, 0, 1, 0, 3])
    for report in (prices.top_price_increases, prices.price_volatility, prices.inflation_index):
        report(table).collect()
