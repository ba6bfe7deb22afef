"""Cleaning rules on hand-made rows, including every quirk kept or fixed."""

import math

import pytest

from pricelake.functions.brands import brand_pattern
from pricelake.functions.cleaning import clean_columns
from pricelake.functions.units import normalized_unit_price

# Brands, names, prices and packs below are made up for the tests.
BRANDS = ["Acme", "Acme Select", "B.Good"]

# (name, price, weight) -> (name out, price, unit, weight, price_per_unit)
CASES = [
    (("Acme Garden Peas 900g", "£1.09", "900g"), ("Garden Peas", 1.09, "g", 900.0, 1.09 / 900)),
    (("Acme Select Fries", "£2.50", "1.5kg"), ("Fries", 2.5, "kg", 1.0, 2.5)),
    (("B.Good Cones 4 Pack", "£2.00", "4 x 110ml"), ("Cones", 2.0, "x", 4.0, 0.5)),
    (("BxGood Cones", "£2.00", "4x110ml"), ("BxGood Cones", 2.0, "ml", 4.0, 0.5)),
    (("7 Seed Loaf", "£1.20", "800g"), (None, 1.2, "g", 800.0, 0.0015)),
    (("Lemon", "£0.30", "Each"), ("Lemon", 0.3, "Each", None, None)),
    (("Cream", "£1.10", "0.5l"), ("Cream", 1.1, "l", 0.0, None)),
    (("Flour", "£0.80", "1,000g"), ("Flour", 0.8, "g", 1.0, 0.8)),
    (("Roll", "85p", "100g"), ("Roll", None, "g", 100.0, None)),
    (("Pie", "Out of Stock", None), ("Pie", None, None, None, None)),
    (("N/A", "N/A", "N/A"), ("N/A", None, "N", None, None)),
    (("Hamper", "£1,299.00", "2kg"), ("Hamper", None, "kg", 2.0, None)),
    ((" Acmeville \tJam ", "£1.00", "250g"), ("ville Jam", 1.0, "g", 250.0, 0.004)),
    (("acme Tea", "£1.00", "80 Pack"), ("acme Tea", 1.0, "Pack", 80.0, 0.0125)),
    (("Acme", "£1.00", "1kg"), ("", 1.0, "kg", 1.0, 1.0)),
    ((None, "\n £3.10 \n", "1l"), (None, 3.1, "l", 1.0, 3.1)),
    (("Tea Bags", "£1.00", None), ("Tea Bags", 1.0, None, None, None)),
    (("Cola", "£1e3", "1l"), ("Cola", None, "l", 1.0, None)),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    brands = spark.createDataFrame([("aldi", b, "facet", None) for b in BRANDS],
                                   "retailer string, brand string, source string, added_on date")
    pattern = brand_pattern(brands)
    rows = spark.createDataFrame([(i, *c[0]) for i, c in enumerate(CASES)],
                                 "i int, product_name string, price string, weight string")
    return {r["i"]: r for r in clean_columns(rows, pattern).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_clean_case(cleaned, i):
    name, price, unit, weight, ppu = CASES[i][1]
    row = cleaned[i]
    assert row["product_name"] == name
    assert row["price"] == price
    assert row["unit"] == unit
    assert row["weight"] == weight
    if ppu is None:
        assert row["price_per_unit"] is None
    else:
        assert math.isclose(row["price_per_unit"], ppu)


PACKS = [
    ("£1.09", "900g", 1.09, 0.9, "kg"),
    ("85p", "4 x 110ml", 0.85, 0.44, "l"),
    ("£1,299.00", "4x110ML", 1299.0, 0.44, "l"),
    ("£2.00", "1,500g", 2.0, 1.5, "kg"),
    ("£2.00", "0.5l", 2.0, 0.5, "l"),
    ("£2.00", "75cl", 2.0, 0.75, "l"),
    ("£2.00", "400g (£2.10/kg)", 2.0, 0.4, "kg"),
    ("£2.00", "Each", 2.0, 1.0, "each"),
    ("£2.00", "6 Pack", 2.0, None, None),
    ("£2.00", "Per kg", 2.0, None, None),
    ("Out of Stock", "1kg", None, 1.0, "kg"),
    ("£2.00", "0g", 2.0, 0.0, "kg"),
]


def test_normalized_unit_prices(spark):
    rows = spark.createDataFrame([(i, p, w) for i, (p, w, *_) in enumerate(PACKS)],
                                 "i int, price string, weight string")
    got = {r["i"]: r for r in normalized_unit_price(rows).collect()}
    for i, (_, _, gbp, qty, unit) in enumerate(PACKS):
        r = got[i]
        assert r["price_gbp"] == gbp
        assert r["base_unit"] == unit
        if qty is None:
            assert r["base_qty"] is None
        else:
            assert math.isclose(r["base_qty"], qty)
        if gbp is None or not qty:
            assert r["unit_price"] is None
        else:
            assert math.isclose(r["unit_price"], gbp / qty)
