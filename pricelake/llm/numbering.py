"""Gapless numbers for rows without passing them through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 1 << 17


def numbered(rows: DataFrame, key: str, order: list[str], name: str, n_rows: int,
             deal_by: list[str] | None = None) -> DataFrame:
    """Number the rows of each ``key`` from 0 in the new long column ``name``.

    Rows are dealt to parts by a hash of ``deal_by``, or else of ``order``,
    about ``PART_ROWS`` to a part, numbered by ``order`` within their part, and shifted by the size of
    the parts before it.  ``order`` should tell rows apart; ``n_rows`` is their
    rough number.  Rows alike in ``deal_by`` get neighbouring numbers if ``order``
    begins with it.
    """
    part = F.pmod(F.xxhash64(*(deal_by or order)), F.lit(n_rows // PART_ROWS + 1)).cast("int")
    dealt = rows.withColumn("_part", part)
    shift = dealt.groupBy(key, "_part").agg(F.count("*").alias("_size")).select(
        F.col(key).alias("_key"), F.col("_part").alias("_of"),
        (F.sum("_size").over(Window.partitionBy(key).orderBy("_part")) - F.col("_size"))
        .alias("_shift"))
    within = F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order))
    return (dealt.withColumn("_row", within)
            .join(shift, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, F.col("_shift") + F.col("_row") - 1)
            .drop("_part", "_row", "_key", "_of", "_shift"))
