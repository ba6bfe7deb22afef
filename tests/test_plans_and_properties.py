"""Plan shapes and properties that must hold for any input."""

import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.functions.brands import brand_pattern
from pricelake.functions.cleaning import clean_columns, remove_pattern
from pricelake.functions.html import parse_page
from pricelake.operators import prices
from tests.compare import diff_rows

MARKUP = st.text(alphabet=string.ascii_letters + string.digits + " <>/=\"'&;#!-\n\t£",
                 max_size=300)


@settings(max_examples=300, deadline=None)
@given(MARKUP, st.sampled_from(["aldi", "tesco", "ocado"]))
def test_parser_never_fails(html, retailer):
    out = parse_page(retailer, html)
    assert out["error"] is None or html == ""
    if retailer == "tesco":
        assert len(out["names"]) == len(out["prices"])
    if retailer == "ocado":
        assert len(out["names"]) == len(out["prices"]) == len(out["weights"])


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow")


def _no_python(plan):
    return not any(node in plan for node in PYTHON_NODES)


def _nodes(plan, name):
    """Operator lines of a formatted plan, e.g. ``(12) Exchange``."""
    return [line for line in plan.splitlines() if re.match(rf"^\(\d+\) {name}\b", line)]


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_cleaning_is_one_projection_without_python(spark, capsys):
    rows = spark.createDataFrame([("Acme Tea 80g", "£1.00", "80g")] * 4,
                                 "product_name string, price string, weight string")
    plan = _plan(clean_columns(rows.repartition(4), "Acme"), capsys)
    assert _no_python(plan)
    assert len(_nodes(plan, "Exchange")) == 1  # only the repartition of the test input


def test_daily_prices_shuffle_once_on_product_key(spark, sf_mid, capsys):
    from pricelake.sources import tables
    listing = tables.read_table(spark, sf_mid, "listing_rows")
    plan = _plan(prices.daily_prices(listing, tables.scrape_runs(spark, sf_mid)), capsys)
    assert _no_python(plan)
    assert len(_nodes(plan, "BroadcastExchange")) == 1
    shuffles = [line for line in plan.splitlines()
                if line.startswith("Arguments: hashpartitioning(")]
    assert len(shuffles) == 1 and "name" in shuffles[0] and "snapshot_date" in shuffles[0]
    assert "ReadSchema: struct<run_id:bigint,category:string,product_name:string," \
           "price:string,weight:string>" in plan


@settings(max_examples=25, deadline=None)
@given(st.permutations(["Halden", "Halden Finest", "Q.E.D.", "Fold+Co", "A", "AB"]))
def test_brand_order_does_not_matter(spark, order):
    frame = spark.createDataFrame([("x", b, "facet", None) for b in order],
                                  "retailer string, brand string, source string, added_on date")
    pattern = brand_pattern(frame)
    df = spark.createDataFrame([("Halden Finest AB Q.E.D. Fold+Co tea",)], "t string")
    assert df.select(remove_pattern(F.col("t"), pattern)).first()[0] == "    tea"


def test_results_do_not_depend_on_partitioning(spark, sf_mid):
    from pricelake.sources import tables
    listing = tables.read_table(spark, sf_mid, "listing_rows")
    runs = tables.scrape_runs(spark, sf_mid)
    one = prices.daily_prices(listing.coalesce(1), runs)
    many = prices.daily_prices(listing.repartition(13, "loaded_at"), runs)
    missing, extra = diff_rows([tuple(r) for r in one.collect()],
                               [tuple(r) for r in many.collect()])
    assert not missing and not extra


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)),
                min_size=1, max_size=6))
def test_zip_keeps_the_shortest_list(spark, sizes):
    from pricelake.operators import extract
    rows = [("aldi", "c", None, i, [f"n{i}-{k}" for k in range(a)],
             [f"p{k}" for k in range(b)], [f"w{k}" for k in range(c)])
            for i, (a, b, c) in enumerate(sizes)]
    parsed = spark.createDataFrame(
        rows, "retailer string, category string, snapshot_date date, page int, "
              "names array<string>, prices array<string>, weights array<string>")
    got = {}
    for r in extract.explode_products(parsed).collect():
        got.setdefault(r.page, []).append((r.position, r.product_name, r.price, r.weight))
    for i, (a, b, c) in enumerate(sizes):
        n = min(a, b, c)
        assert sorted(got.get(i, [])) == [(k + 1, f"n{i}-{k}", f"p{k}", f"w{k}")
                                          for k in range(n)]
