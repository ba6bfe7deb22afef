"""Whitespace handling shared by every cleaning rule.

Java's default ``\\s`` misses the no-break space and other Unicode blanks, and
``trim`` only removes ASCII spaces.  WS is the Unicode White_Space set written
as an explicit class (tab to carriage return, next-line, and the Z
categories), so the same class works in Java and in RE2-based engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: U+0009..U+000D, U+0085 and general category Z.
WS = r"[\t-\r\x{85}\p{Z}]"


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Turn every white-space run into one space and trim both ends."""
    return strip_ws(F.regexp_replace(col, rf"{WS}+", " "))


def is_blank_name(col: Column) -> Column:
    """True for a product name that is null, empty or the ``N/A`` sentinel."""
    trimmed = strip_ws(col)
    return col.isNull() | (trimmed == "") | (trimmed == "N/A")
