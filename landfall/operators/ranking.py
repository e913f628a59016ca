"""Ranking operators: top-k per group with ties, global top-k, latest reading per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_dense(df: DataFrame, partition_by: Sequence[str], order_col: str, k: int,
                rank_col: str = "rank") -> DataFrame:
    """Rows whose dense rank by ``order_col`` descending within a group is at most k.

    Ties share a rank, so a group can return more than k rows. Spark plans the
    rank filter as a group limit on both sides of the shuffle, so each task
    forwards at most its own top rows per group.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(order_col).desc())
    return df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= k)


def global_top_k_dense(df: DataFrame, order_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Dense top-k over the whole table without funnelling it through one task.

    The k largest distinct values of ``order_col`` are found with a
    distributed take-ordered (each task keeps its own top k), ranked on k rows,
    and joined back; the join side holds exactly k rows by construction.
    """
    top_values = (df.select(order_col).distinct()
                  .orderBy(F.col(order_col).desc()).limit(k))
    ranked = top_values.withColumn(
        rank_col, F.dense_rank().over(Window.orderBy(F.col(order_col).desc())))
    return df.join(F.broadcast(ranked), order_col)


def latest_per_key(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Every row on each key's newest date, so ties on that date all survive."""
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    return (df.withColumn("_rank", F.dense_rank().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))
