"""The brand alternation used to remove or find brands in product names.

Brands are sorted longest first and joined with ``|``.  Java's regex engine
tries alternatives in order, so at each place the first alternative that
matches is the longest brand starting there, and scanning left to right gives
leftmost-longest deletion.  Each brand is escaped character by character
(``\\Q..\\E`` quoting would break on a brand that itself contains ``\\E``).

Columns are cleaned with the same alternation written as a prefix tree, which
stays fast for thousands of brands.  The list is a lookup table; its pattern is
handed to the column expressions as a literal, so it is compiled once per task
rather than per row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regex metacharacters that must be escaped to match literally.
_META = r"([\\^$.|?*+()\[\]{}\-&~#])"


def escape_literal(col: Column) -> Column:
    """Escape regex metacharacters so the text matches only itself."""
    return F.regexp_replace(col, _META, r"\\$1")


def distinct_brands(brand_list: DataFrame) -> DataFrame:
    """Non-null, non-empty brand values, distinct and case-sensitive."""
    return (brand_list.select("brand")
            .where(F.col("brand").isNotNull() & (F.col("brand") != ""))
            .distinct())


def brand_pattern_frame(brand_list: DataFrame) -> DataFrame:
    """One row: ``pattern`` (longest-first escaped alternation), ``brands``."""
    ordered = F.sort_array(F.collect_list(F.struct(
        (-F.length("brand")).alias("neg_len"), F.col("brand"),
        escape_literal(F.col("brand")).alias("quoted"))))
    return (distinct_brands(brand_list)
            .agg(ordered.alias("items"))
            .select(F.array_join(F.col("items.quoted"), "|").alias("pattern"),
                    F.size("items").cast("int").alias("brands")))


def _branches(endings: list[str]) -> str:
    """Pattern for sorted distinct endings that share what came before them."""
    may_stop = endings[0] == ""
    branches = []
    for _, same in groupby(endings[may_stop:], key=lambda ending: ending[0]):
        group = list(same)
        common = os.path.commonprefix([group[0], group[-1]])
        branches.append(re.sub(_META, r"\\\1", common) + _branches([g[len(common):] for g in group]))
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)})" + "?" * may_stop


def nested_pattern(brands: Iterable[str]) -> str:
    """The longest-first alternation written as a prefix tree.

    Brands with a common beginning share it, so at each place of a text at most
    one branch fits per level and a long brand list costs hardly more than a
    short one.  A brand that begins another is tried after it.
    """
    known = sorted({b for b in brands if b})
    if not known:
        return ""
    first = "".join(re.sub(_META, r"\\\1", c) for c in sorted({b[0] for b in known}))
    return f"(?=[{first}]){_branches(known)}"


def brand_pattern(brand_list: DataFrame) -> str:
    """The pattern that matches the longest listed brand (empty without brands)."""
    return nested_pattern(r["brand"] for r in distinct_brands(brand_list).collect())


def matched_brand(text: Column, pattern: str) -> Column:
    """Leftmost, then longest, brand occurring in ``text`` (NULL if none)."""
    if not pattern:
        return F.lit(None).cast("string")
    return F.regexp_substr(text, F.lit(pattern))
