"""Straight-line gap filling of a dated series, per series key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interpolate_linear(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                       out_col: str = "value", flag_col: str = "filled") -> DataFrame:
    """Fills NULL values linearly in days between the nearest earlier and later values.

    The nearest known neighbours come from two window scans per series (last
    non-NULL before, in each direction), so a series is processed in two
    sorted passes with no self-join. A NULL with no value on one side stays
    NULL and is not flagged.
    """
    order = F.unix_date(F.col(date_col))
    w = Window.partitionBy(*keys).orderBy(order)
    known = F.when(F.col(value_col).isNotNull(), F.struct(order.alias("d"), F.col(value_col).alias("v")))
    before = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    back = Window.partitionBy(*keys).orderBy(order.desc())
    after = F.last(known, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
    out = df.withColumn("_b", before).withColumn("_a", after)
    fraction = (order - F.col("_b.d")) / (F.col("_a.d") - F.col("_b.d"))
    guess = F.col("_b.v") + (F.col("_a.v") - F.col("_b.v")) * fraction
    fillable = F.col(value_col).isNull() & F.col("_b").isNotNull() & F.col("_a").isNotNull()
    return (out.withColumn(out_col, F.when(F.col(value_col).isNotNull(), F.col(value_col))
                           .when(fillable, guess))
            .withColumn(flag_col, fillable)
            .drop("_b", "_a"))
