"""Products listed more than once, with null places and exact repeats."""

from pricelake import schemas
from pricelake.operators import listings


def _row(page, position, price="£1.00"):
    return {"run_id": 1, "category": "c", "page": page, "position": position,
            "product_name": "Beans", "price": price, "weight": None}


def test_duplicates_are_counted_after_one_shuffle(spark):
    rows = spark.createDataFrame(
        [_row(1, 1), _row(1, 1), _row(1, 1, "£2.00"), _row(2, 3), _row(None, 3), _row(3, None)],
        schemas.LISTING_ROWS)
    found = listings.duplicate_listings(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan
    assert [tuple(r) for r in found.collect()] == [(1, "c", "Beans", "", 6, 2, 1)]
