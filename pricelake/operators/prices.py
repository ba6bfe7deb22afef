"""Price history from raw listing rows.

Everything starts from :func:`daily_prices`: one price per product (retailer,
name, pack) and snapshot date.  Product-level windows partition by the
product key, whose groups are bounded by the number of observed days, so no
window ever gathers a retailer or category into one task.  Retailer-level
rankings go through the salted top-k in :mod:`pricelake.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.cleaning import price_value, product_key_columns
from pricelake.functions.text import is_blank_name, strip_ws
from pricelake.operators.ranking import top_k_per_group

PRODUCT = ("retailer", "name", "pack")
SENTINEL_PRICES = ("out of stock", "n/a")


def with_runs(listing: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Listing rows with their run's retailer, snapshot_date and started_at.

    Runs are one row per scraper invocation, tiny next to the rows; Spark
    broadcasts them when their measured size is under the broadcast
    threshold and shuffles otherwise.
    """
    return listing.join(
        runs.select("run_id", "retailer", "snapshot_date", "started_at"),
        "run_id", how)


def latest_run_first(value: Column) -> Column:
    """Ordering struct: newest run first (started_at, then run_id), then value.

    ``min`` over it returns the smallest value among the rows of the latest
    run, in one partially aggregated pass.
    """
    return F.struct((-F.unix_micros("started_at")).alias("s"),
                    (-F.col("run_id")).alias("r"), value.alias("v"))


def priced_rows(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows with a run, a readable price and a real name, keyed by product."""
    rows = with_runs(listing, runs).withColumn("price", price_value(F.col("price")))
    rows = rows.where(F.col("price").isNotNull() & ~is_blank_name(F.col("product_name")))
    return product_key_columns(rows)


def daily_prices(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """One price per product and snapshot date.

    Only rows of the latest-started run of that retailer and date that lists
    the product count (ties: larger run_id); the price is their lowest and the
    category the alphabetically smallest.
    """
    best = (priced_rows(listing, runs)
            .groupBy(*PRODUCT, "snapshot_date")
            .agg(F.min(latest_run_first(F.col("price"))).alias("p"),
                 F.min(latest_run_first(F.col("category"))).alias("c")))
    return best.select(*PRODUCT, "snapshot_date",
                       F.col("c.v").alias("category"), F.col("p.v").alias("price"))


def _product_window() -> Window:
    return Window.partitionBy(*PRODUCT).orderBy("snapshot_date")


def price_changes(daily: DataFrame, keep_category: bool = False) -> DataFrame:
    """Each change of a product's price from its previous observed date."""
    w = _product_window()
    cols = [*PRODUCT, "snapshot_date", "prev_date", "prev_price", "price",
            "change_pct"] + (["category"] if keep_category else [])
    return (daily
            .withColumn("prev_date", F.lag("snapshot_date").over(w))
            .withColumn("prev_price", F.lag("price").over(w))
            .where(F.col("prev_price").isNotNull()
                   & (F.col("price") != F.col("prev_price")))
            .withColumn("change_pct", F.try_divide(F.col("price") - F.col("prev_price"),
                                                   F.col("prev_price")) * 100.0)
            .select(*cols))


def price_change_alerts(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Changes that trip an active rule (retailer and category NULL = any).

    Rules are a small settings table.  To keep this an equi-join, each change
    is offered under its own retailer and category and under "any"; the rule
    table is broadcast and matched on those keys, then the threshold is
    checked with the change rounded to 6 decimals.
    """
    active = rules.where(F.col("active")).select(
        "rule_id", F.col("retailer").alias("rule_retailer"),
        F.col("category").alias("rule_category"), "min_change_pct", "direction")
    offered = (changes
               .withColumn("rule_retailer", F.explode(F.array(
                   F.col("retailer"), F.lit(None).cast("string"))))
               .withColumn("rule_category", F.explode(F.array(
                   F.col("category"), F.lit(None).cast("string")))))
    cond = ((offered["rule_retailer"].eqNullSafe(active["rule_retailer"]))
            & (offered["rule_category"].eqNullSafe(active["rule_category"])))
    joined = offered.join(F.broadcast(active), cond).drop(active["rule_retailer"]).drop(
        active["rule_category"])
    pct = F.round(F.col("change_pct"), 6)
    m = F.col("min_change_pct")
    trips = (F.when(F.col("direction") == "up", pct >= m)
             .when(F.col("direction") == "down", pct <= -m)
             .when(F.col("direction") == "both", F.abs(pct) >= m)
             .otherwise(F.lit(False)))
    return joined.where(trips).select("rule_id", *PRODUCT, "snapshot_date",
                                      "category", "change_pct")


def price_alert_digest(alerts: DataFrame) -> DataFrame:
    """One row per alert rule and day that sums up the changes which tripped it.

    ``top_name`` is the product with the largest change in either direction,
    compared after rounding to 6 decimals; of equal ones the smallest name.
    """
    pct = F.col("change_pct")
    largest = F.min(F.struct((-F.abs(F.round(pct, 6))).alias("size"), "name"))
    return alerts.groupBy("rule_id", "snapshot_date").agg(
        F.count("*").alias("alerts"), F.count_if(pct > 0).alias("rises"), F.count_if(pct < 0).alias("cuts"),
        F.max(F.when(pct > 0, pct)).alias("max_rise_pct"), F.min(F.when(pct < 0, pct)).alias("max_cut_pct"),
        largest["name"].alias("top_name"))


def month_of(col: str = "snapshot_date") -> Column:
    return F.trunc(F.col(col), "month")


def inflation_index(daily: DataFrame, by: tuple[str, ...] = ("retailer",)) -> DataFrame:
    """Chained monthly index per group from geometric mean price ratios.

    A product's monthly price is its mean daily price; the link of month m
    is exp(mean ln(p_m / p_m-1)) over products priced in both m and the
    month before (1 with none); the index is 100 in the group's first month
    and chains the links after it, months without data included.  ``by`` is
    the grouping (retailer, or retailer and category).
    """
    by = list(by)
    monthly = (daily.withColumn("month", month_of())
               .groupBy(*PRODUCT, *[c for c in by if c not in PRODUCT], "month")
               .agg(F.avg("price").alias("mprice")))
    w = Window.partitionBy(*PRODUCT, *[c for c in by if c not in PRODUCT]).orderBy("month")
    links = (monthly
             .withColumn("prev_month", F.lag("month").over(w))
             .withColumn("prev_mprice", F.lag("mprice").over(w))
             .where(F.col("prev_month") == F.add_months(F.col("month"), -1))
             .groupBy(*by, "month")
             .agg(F.avg(F.ln(F.try_divide("mprice", "prev_mprice"))).alias("log_link"),
                  F.count("*").alias("matched")))
    span = (monthly.groupBy(*by)
            .agg(F.min("month").alias("first"), F.max("month").alias("last"))
            .select(*by, F.explode(F.sequence(
                "first", "last", F.expr("interval 1 month"))).alias("month")))
    chain = Window.partitionBy(*by).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (span.join(links, [*by, "month"], "left")
            .withColumn("log_link", F.coalesce("log_link", F.lit(0.0)))
            .withColumn("matched", F.coalesce("matched", F.lit(0)).cast("bigint"))
            .withColumn("price_index", 100.0 * F.exp(F.sum("log_link").over(chain)))
            .select(*by, F.col("month").cast("date").alias("month"),
                    "price_index", "matched"))


def cross_retailer_comparison(daily: DataFrame) -> DataFrame:
    """The same product (name and pack, any case) at two retailers on a date."""
    keyed = (daily.withColumn("name_key", F.lower("name"))
             .withColumn("pack_key", F.lower("pack"))
             .groupBy("snapshot_date", "name_key", "pack_key", "retailer")
             .agg(F.min("price").alias("price")))
    key = ["snapshot_date", "name_key", "pack_key"]
    left = keyed.select(*key, F.col("retailer").alias("retailer_1"),
                        F.col("price").alias("price_1"))
    right = keyed.select(*key, F.col("retailer").alias("retailer_2"),
                         F.col("price").alias("price_2"))
    return (left.join(right, key)
            .where(F.col("retailer_1") < F.col("retailer_2"))
            .withColumn("ratio", F.try_divide("price_2", "price_1"))
            .select(*key, "retailer_1", "retailer_2", "price_1", "price_2", "ratio"))


def retailer_price_gap(comparison: DataFrame) -> DataFrame:
    """Monthly geometric mean price ratio per retailer pair."""
    return (comparison.withColumn("month", month_of())
            .groupBy("month", "retailer_1", "retailer_2")
            .agg(F.exp(F.avg(F.ln("ratio"))).alias("gap"),
                 F.count("*").alias("pairs")))


def daily_category_stats(daily: DataFrame) -> DataFrame:
    """Products listed and the spread of their prices per category and date."""
    return (daily.groupBy("retailer", "category", "snapshot_date")
            .agg(F.count("*").alias("products"), F.min("price").alias("min_price"),
                 F.median("price").alias("median_price"),
                 F.avg("price").alias("mean_price"), F.max("price").alias("max_price")))


def top_price_increases(daily: DataFrame, k: int = 20) -> DataFrame:
    """The k products per retailer whose price rose most from first to last."""
    span = (daily.groupBy(*PRODUCT)
            .agg(F.count("*").alias("n"),
                 F.min("snapshot_date").alias("first_date"),
                 F.max("snapshot_date").alias("last_date"),
                 F.min_by("price", "snapshot_date").alias("first_price"),
                 F.max_by("price", "snapshot_date").alias("last_price"))
            .where(F.col("n") >= 2)
            .withColumn("rise_pct", F.try_divide(F.col("last_price") - F.col("first_price"),
                                                 F.col("first_price")) * 100.0))
    ranked = top_k_per_group(
        span, ["retailer"],
        [F.col("rise_pct").desc(), F.col("name").asc(), F.col("pack").asc()], k,
        salt=F.xxhash64("name", "pack"))
    return ranked.select("retailer", F.col("rank_no").cast("int"), "name", "pack",
                         "first_date", "last_date", "first_price", "last_price",
                         "rise_pct")


def is_unpriced(price: Column) -> Column:
    """Whether a listed price is missing or says that there is none."""
    return price.isNull() | F.lower(strip_ws(price)).isin(*SENTINEL_PRICES)


def out_of_stock_rate(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Share of listed rows shown without a price, per category and date."""
    return (with_runs(listing, runs)
            .groupBy("retailer", "category", "snapshot_date")
            .agg(F.count("*").alias("row_count"),
                 F.count_if(is_unpriced(F.col("price"))).alias("unpriced"))
            .withColumn("rate", F.col("unpriced") / F.col("row_count")))


def stockout_spells(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Unbroken spells in which a product is listed, but never with a price.

    Dates on which no run lists the product neither break nor lengthen a spell.
    """
    rows = product_key_columns(with_runs(listing, runs)).where(~is_blank_name(F.col("product_name")))
    observed = (rows.groupBy(*PRODUCT, "snapshot_date")
                .agg(F.bool_and(is_unpriced(F.col("price"))).alias("out")))
    w = _product_window()
    # All dates of a spell have as many priced dates before them.
    return (observed.withColumns({"next_date": F.lead("snapshot_date").over(w),
                                  "spell": F.count_if(~F.col("out")).over(w)})
            .where("out").groupBy(*PRODUCT, "spell")
            .agg(F.min("snapshot_date").alias("first_out"), F.max("snapshot_date").alias("last_out"),
                 F.count("*").alias("days_out"), F.max_by("next_date", "snapshot_date").alias("back_on"))
            .drop("spell"))


def new_and_delisted(daily: DataFrame) -> DataFrame:
    """Products appearing in or leaving a category between observed dates."""
    present = daily.select("retailer", "category", "snapshot_date", "name", "pack").distinct()
    dates = present.select("retailer", "category", "snapshot_date").distinct()
    w = Window.partitionBy("retailer", "category").orderBy("snapshot_date")
    steps = (dates.withColumn("prev_date", F.lag("snapshot_date").over(w))
             .where(F.col("prev_date").isNotNull()))
    key = ["retailer", "category", "name", "pack"]
    on_d = present.join(steps, ["retailer", "category", "snapshot_date"])
    new = (on_d.join(present.withColumnRenamed("snapshot_date", "prev_date"),
                     [*key, "prev_date"], "left_anti")
           .withColumn("event", F.lit("new")))
    on_p = present.withColumnRenamed("snapshot_date", "prev_date").join(
        steps, ["retailer", "category", "prev_date"])
    gone = (on_p.join(present, [*key, "snapshot_date"], "left_anti")
            .withColumn("event", F.lit("delisted")))
    cols = ["retailer", "category", "snapshot_date", "prev_date", "event", "name", "pack"]
    return new.select(*cols).unionByName(gone.select(*cols))


def price_outliers(daily: DataFrame, min_rows: int = 5, threshold: float = 5.0) -> DataFrame:
    """Prices whose log distance from the day's category median is large.

    Robust z-score: |ln p - median| / MAD, within retailer, category and date.
    """
    g = Window.partitionBy("retailer", "category", "snapshot_date")
    scored = (daily.withColumn("x", F.ln("price"))
              .withColumn("n", F.count("*").over(g))
              .where(F.col("n") >= min_rows)
              .withColumn("m", F.median("x").over(g))
              .withColumn("dev", F.abs(F.col("x") - F.col("m")))
              .withColumn("mad", F.median("dev").over(g))
              .withColumn("score", F.col("dev") / F.col("mad")))
    return (scored.where((F.col("mad") > 0) & (F.col("score") > threshold))
            .select("retailer", "category", "snapshot_date", "name", "pack",
                    "price", "score"))


def price_volatility(daily: DataFrame) -> DataFrame:
    """Observed days, changes, range and coefficient of variation per product."""
    changed = F.col("price") != F.lag("price").over(_product_window())
    return (daily.withColumn("changed", F.coalesce(changed, F.lit(False)))
            .groupBy(*PRODUCT)
            .agg(F.count("*").alias("days"),
                 F.count_if("changed").alias("changes"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.avg("price").alias("mean_price"),
                 F.stddev_pop("price").alias("sd"))
            .withColumn("cv", F.coalesce(F.try_divide("sd", "mean_price"), F.lit(0.0)))
            .drop("sd"))


def week_start(col: str = "snapshot_date") -> Column:
    """Monday of the date's ISO week."""
    return F.date_sub(F.col(col), (F.dayofweek(col) + 5) % 7)


def weekly_price_rollup(daily: DataFrame) -> DataFrame:
    """Lowest, highest and last price and days observed per product and week."""
    return (daily.withColumn("week_start", week_start())
            .groupBy(*PRODUCT, "week_start")
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.max_by("price", "snapshot_date").alias("last_price"),
                 F.count("*").alias("days")))


def monthly_category_prices(daily: DataFrame) -> DataFrame:
    """Monthly median and mean daily price per retailer and category."""
    return (daily.withColumn("month", month_of())
            .groupBy("retailer", "category", "month")
            .agg(F.count("*").alias("observations"),
                 F.count_distinct("name", "pack").alias("products"),
                 F.median("price").alias("median_price"),
                 F.avg("price").alias("mean_price")))


def price_change_frequency(daily: DataFrame, changes: DataFrame) -> DataFrame:
    """Share of a retailer's products whose price changed in each month."""
    products = (daily.withColumn("month", month_of())
                .groupBy("retailer", "month")
                .agg(F.count_distinct("name", "pack").alias("products")))
    moved = (changes.withColumn("month", month_of())
             .groupBy("retailer", "month", "name", "pack")
             .agg(F.max(F.col("change_pct") > 0).alias("rose"),
                  F.max(F.col("change_pct") < 0).alias("cut"))
             .groupBy("retailer", "month")
             .agg(F.count("*").alias("changed"), F.count_if("rose").alias("rises"),
                  F.count_if("cut").alias("cuts")))
    return (products.join(moved, ["retailer", "month"], "left")
            .fillna(0, ["changed", "rises", "cuts"])
            .withColumn("freq", F.col("changed") / F.col("products"))
            .select("retailer", "month", "products", "changed", "rises", "cuts", "freq"))


def category_price_rank(daily: DataFrame) -> DataFrame:
    """Percentile rank of each price within its category and date, with tier."""
    w = Window.partitionBy("retailer", "category", "snapshot_date").orderBy("price")
    pct = F.percent_rank().over(w)
    return (daily.withColumn("pct_rank", pct)
            .withColumn("tier", F.when(F.col("pct_rank") < 1 / 3, "low")
                        .when(F.col("pct_rank") < 2 / 3, "mid").otherwise("high"))
            .select("retailer", "category", "snapshot_date", "name", "pack",
                    "price", "pct_rank", "tier"))


def price_trend_fit(daily: DataFrame, min_dates: int = 3) -> DataFrame:
    """Least-squares line of price against days since 2024-01-01 per product."""
    x = F.datediff(F.col("snapshot_date"), F.lit("2024-01-01").cast("date")).cast("double")
    return (daily.withColumn("x", x)
            .groupBy(*PRODUCT)
            .agg(F.count("*").alias("n"),
                 F.regr_slope("price", "x").alias("slope"),
                 F.regr_intercept("price", "x").alias("intercept"),
                 F.covar_pop("x", "price").alias("cxy"),
                 F.var_pop("x").alias("vx"), F.var_pop("price").alias("vy"))
            .where(F.col("n") >= min_dates)
            .withColumn("r2", F.when(F.col("vy") > 0, F.try_divide(
                F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"))))
            .select(*PRODUCT, "n", "slope", "intercept", "r2"))


def assortment_overlap(daily: DataFrame) -> DataFrame:
    """Products in common and Jaccard index per month and retailer pair.

    Each product key is sold by at most a handful of retailers, so the pairs
    are generated per key from that short list, never across products.
    """
    keyed = (daily.select(month_of().alias("month"), "retailer",
                          F.lower("name").alias("k1"), F.lower("pack").alias("k2"))
             .distinct())
    sizes = keyed.groupBy("month", "retailer").agg(F.count("*").alias("products"))
    sellers = (keyed.groupBy("month", "k1", "k2")
               .agg(F.array_sort(F.collect_set("retailer")).alias("rs")))
    pairs = (sellers
             .select("month", F.explode(F.expr(
                 "flatten(transform(rs, (a, i) -> transform(slice(rs, i + 2, size(rs)),"
                 " b -> named_struct('retailer_1', a, 'retailer_2', b))))")).alias("p"))
             .groupBy("month", "p.retailer_1", "p.retailer_2")
             .agg(F.count("*").alias("common")))
    s1 = sizes.select("month", F.col("retailer").alias("retailer_1"),
                      F.col("products").alias("products_1"))
    s2 = sizes.select("month", F.col("retailer").alias("retailer_2"),
                      F.col("products").alias("products_2"))
    both = s1.join(s2, "month").where(F.col("retailer_1") < F.col("retailer_2"))
    return (both.join(pairs, ["month", "retailer_1", "retailer_2"], "left")
            .withColumn("common", F.coalesce("common", F.lit(0)).cast("bigint"))
            .withColumn("jaccard", F.col("common") / (F.col("products_1")
                        + F.col("products_2") - F.col("common")))
            .select("month", "retailer_1", "retailer_2", "products_1", "products_2",
                    "common", "jaccard"))


def price_panel_fill(daily: DataFrame) -> DataFrame:
    """Each product's last known price on every date its retailer was seen.

    Panel dates get a per-retailer index; a product expands to the index
    range between its first and last observation and joins the (small,
    bounded by days) date table on (retailer, index), so no range join and
    no retailer-sized partition is needed.
    """
    dates = daily.select("retailer", "snapshot_date").distinct()
    idx_w = Window.partitionBy("retailer").orderBy("snapshot_date")
    indexed = dates.withColumn("idx", F.row_number().over(idx_w))
    obs = daily.join(indexed, ["retailer", "snapshot_date"])
    ranges = obs.groupBy(*PRODUCT).agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    grid = (ranges.select(*PRODUCT, F.explode(F.sequence("lo", "hi")).alias("idx"))
            .join(indexed, ["retailer", "idx"]))
    filled_w = _product_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.join(obs.select(*PRODUCT, "idx", "price"), [*PRODUCT, "idx"], "left")
            .withColumn("filled", F.col("price").isNull())
            .withColumn("price", F.last("price", ignorenulls=True).over(filled_w))
            .select(*PRODUCT, "snapshot_date", "price", "filled"))


def rerun_conflicts(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Products priced differently by two runs of one retailer on one date."""
    per_run = (priced_rows(listing, runs)
               .groupBy(*PRODUCT, "snapshot_date", "run_id", "started_at")
               .agg(F.min("price").alias("run_price")))
    return (per_run.groupBy(*PRODUCT, "snapshot_date")
            .agg(F.count("*").alias("runs"), F.min("run_price").alias("min_price"),
                 F.max("run_price").alias("max_price"),
                 F.min(latest_run_first(F.col("run_price"))).alias("kept"))
            .where((F.col("runs") >= 2) & (F.col("min_price") != F.col("max_price")))
            .select(*PRODUCT, "snapshot_date", "runs", "min_price", "max_price",
                    F.col("kept.v").alias("kept_price")))


def basket_cost(daily: DataFrame, basket: DataFrame) -> DataFrame:
    """Cost of a basket of (name, pack) keys per retailer and date.

    ``basket`` is a small frame of distinct lower-cased keys (name_key,
    pack_key); only retailer-dates that carry every key get a row.
    """
    items = basket.select("name_key", "pack_key").distinct()
    n_items = F.lit(items.count())
    priced = (daily.withColumn("name_key", F.lower("name"))
              .withColumn("pack_key", F.lower("pack"))
              .join(F.broadcast(items), ["name_key", "pack_key"])
              .groupBy("retailer", "snapshot_date", "name_key", "pack_key")
              .agg(F.min("price").alias("price")))
    return (priced.groupBy("retailer", "snapshot_date")
            .agg(F.count("*").alias("found"), F.sum("price").alias("cost"))
            .where(F.col("found") == n_items)
            .select("retailer", "snapshot_date", F.col("found").cast("int").alias("items"),
                    "cost"))


def basket_keys(basket: DataFrame) -> DataFrame:
    """Product keys of hand-written basket rows (``product_name``, ``pack``).

    Both are tidied as daily prices tidy them and lower-cased, so letter case,
    blanks and repeated rows don't matter.
    """
    keyed = product_key_columns(basket, weight_col="pack")
    return keyed.select(F.lower("name").alias("name_key"), F.lower("pack").alias("pack_key")).distinct()


# Upper edges (in pounds) of the price bands of the price ladder.
LADDER_EDGES = (1.0, 2.0, 5.0, 10.0)


def price_ladder(daily: DataFrame, edges: tuple[float, ...] = LADDER_EDGES) -> DataFrame:
    """Products per price band within each retailer, category and date.

    Bands are [0, e1), [e1, e2), ..., [ek, inf); ``share`` is the band's
    part of the group's products.
    """
    labels = ([f"0-{edges[0]:g}"] + [f"{a:g}-{b:g}" for a, b in zip(edges, edges[1:])]
              + [f"{edges[-1]:g}+"])
    band_no = sum((F.col("price") >= e).cast("int") for e in edges)
    group = ["retailer", "category", "snapshot_date"]
    counts = (daily.withColumn("band_no", band_no)
              .groupBy(*group, "band_no").agg(F.count("*").alias("products")))
    total = Window.partitionBy(*group)
    return counts.select(
        *group, F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("band_no") + 1)
        .alias("band"), "products",
        (F.col("products") / F.sum("products").over(total)).alias("share"))
