"""Comparable unit prices: price per kilogram, litre or item.

Unlike the scraper's own cleaning, these rules read pence (``85p``),
thousands commas (``£1,299.00``), decimals (``1.5kg``) and multipacks
(``4 x 110ml``) correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import strip_ws

_POUNDS = r"^£([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)$"
_PENCE = r"^([0-9]+)p$"
# Optional multiplier, then a size with optional commas and decimals, then a
# metric unit; matched case-insensitively on the trimmed pack text.
_PACK = (r"^(?i)(?:([0-9]+)\s*x\s*)?([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)\s*"
         r"(kg|g|ml|cl|l)$")
_TRAILING_NOTE = r"\s*\([^()]*\)$"

# Factor from each accepted unit to its base unit, and the base unit itself.
UNIT_FACTORS = {"g": 0.001, "kg": 1.0, "ml": 0.001, "cl": 0.01, "l": 1.0}
BASE_UNITS = {"g": "kg", "kg": "kg", "ml": "l", "cl": "l", "l": "l"}


def price_gbp(price: Column) -> Column:
    """Price text in pounds: ``£1,299.00`` is 1299.0, ``85p`` is 0.85."""
    text = strip_ws(price)
    pounds = F.regexp_replace(F.regexp_extract(text, _POUNDS, 1), ",", "")
    pence = F.regexp_extract(text, _PENCE, 1)
    return (F.when(text.rlike(_POUNDS), pounds.try_cast("double"))
            .when(text.rlike(_PENCE), pence.try_cast("double") / 100.0))


def _unit_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def pack_columns(weight: Column) -> tuple[Column, Column]:
    """(base_qty, base_unit) of a pack text, both NULL when unreadable."""
    text = F.regexp_replace(strip_ws(weight), _TRAILING_NOTE, "")
    multiplier = F.coalesce(
        F.nullif(F.regexp_extract(text, _PACK, 1), F.lit("")).try_cast("double"),
        F.lit(1.0))
    size = F.regexp_replace(F.regexp_extract(text, _PACK, 2), ",", "").try_cast("double")
    unit = F.lower(F.regexp_extract(text, _PACK, 3))
    metric = text.rlike(_PACK)
    each = F.lower(text) == "each"
    qty = (F.when(metric, multiplier * size * _unit_map(UNIT_FACTORS)[unit])
           .when(each, F.lit(1.0)))
    base = (F.when(metric, _unit_map(BASE_UNITS)[unit])
            .when(each, F.lit("each")))
    return qty, base


def normalized_unit_price(df, price_col: str = "price", weight_col: str = "weight"):
    """Add ``price_gbp``, ``base_qty``, ``base_unit`` and ``unit_price``."""
    qty, base = pack_columns(F.col(weight_col))
    out = df.withColumns({"price_gbp": price_gbp(F.col(price_col)),
                          "base_qty": qty, "base_unit": base})
    return out.withColumn(
        "unit_price",
        F.when(F.col("base_qty") != 0,
               F.try_divide(F.col("price_gbp"), F.col("base_qty"))))
