"""Row-local cleaning of raw listing text, as Spark column expressions.

These follow the scraper's own cleaning rules, keeping their quirks where they
return a value (``1.5kg`` reads as quantity 1, ``4 x 110ml`` as unit ``x``)
and giving NULL where that cleaning would abort or divide by zero.

Everything here is a built-in expression, so a cleaning projection stays in
one whole-stage-codegen span with no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import collapse_ws, strip_ws

# A plain ASCII decimal: digits, optionally a point and more digits.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def price_value(price: Column) -> Column:
    """Price text to a double: strip blanks, delete every pound sign.

    Only a plain decimal is read; ``85p``, ``£1,299.00`` or ``Out of Stock``
    give NULL instead of failing the job.
    """
    text = F.replace(strip_ws(price), F.lit("£"), F.lit(""))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def pack_unit(weight: Column) -> Column:
    """First ASCII letter run of the pack text that ends at a word boundary."""
    return F.regexp_substr(weight, F.lit(r"(?U)[a-zA-Z]+\b"))


def pack_quantity(weight: Column) -> Column:
    """First ASCII digit run of the pack text, as a double (``0.5l`` is 0)."""
    return F.regexp_substr(weight, F.lit(r"[0-9]+")).try_cast("double")


def name_before_digit(name: Column) -> Column:
    """The name up to its first digit; NULL when it starts with a digit."""
    return F.when(~name.rlike(r"^(?U)\d"),
                  F.regexp_extract(name, r"^(?U)\D*", 0))


def unit_price(price: Column, quantity: Column) -> Column:
    """Price over quantity; NULL when either is NULL or the quantity is 0."""
    return F.when(quantity != 0, F.try_divide(price, quantity))


def remove_pattern(text: Column, pattern: str) -> Column:
    """Delete every match of ``pattern`` (a no-op for an empty pattern)."""
    if not pattern:
        return text
    return F.regexp_replace(text, F.lit(pattern), F.lit(""))


def clean_name(name: Column, brand_pattern: str) -> Column:
    """Brand-free product name: cut at the first digit, remove brands, tidy."""
    return collapse_ws(remove_pattern(name_before_digit(name), brand_pattern))


def clean_columns(df, brand_pattern: str, name_col: str = "product_name",
                  price_col: str = "price", weight_col: str = "weight"):
    """Replace the raw text columns of ``df`` by their cleaned values.

    Adds ``unit`` and ``price_per_unit``; the unit is read from the pack text
    before ``weight`` is overwritten by its quantity.
    """
    price = price_value(F.col(price_col))
    quantity = pack_quantity(F.col(weight_col))
    return df.withColumns({
        "unit": pack_unit(F.col(weight_col)),
        name_col: clean_name(F.col(name_col), brand_pattern),
        price_col: price,
        weight_col: quantity,
        "price_per_unit": unit_price(price, quantity),
    })


def product_key_columns(df, name_col: str = "product_name",
                        weight_col: str = "weight"):
    """Add the product key used by price history: ``name`` and ``pack``.

    Both keep their case; white space runs become one space and the ends are
    trimmed; a missing pack is the empty string.
    """
    return df.withColumns({
        "name": collapse_ws(F.col(name_col)),
        "pack": F.coalesce(collapse_ws(F.col(weight_col)), F.lit("")),
    })


__all__ = [
    "clean_columns", "clean_name", "name_before_digit", "pack_quantity",
    "pack_unit", "price_value", "product_key_columns", "remove_pattern",
    "strip_ws", "unit_price",
]
