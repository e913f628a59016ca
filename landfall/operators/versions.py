"""Versions of records that are delivered more than once: the first, the latest, or all with their spans.

``order`` names the columns that put a record's rows in time. Rows equal in every column are one.
Grouping aggregates map-side, so a record with very many copies never sends them all to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _one_version(rows: DataFrame, key: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    rest = [c for c in rows.columns if c not in key and c not in order]
    chosen = rows.groupBy(*key).agg(pick(F.struct(*order, *rest)).alias("v"))
    return chosen.select(*[F.col(c if c in key else f"v.{c}").alias(c) for c in rows.columns])


def latest_version(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per record: the last in ``order``."""
    return _one_version(rows, key, order, F.max)


def first_version(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per record: the first in ``order``."""
    return _one_version(rows, key, order, F.min)


def version_spans(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Every version of each record, with the span in which it was the current one.

    A row starts a version when a column outside ``key`` and ``order`` differs from the row
    before it, NULLs being equal. Adds ``version`` (1, 2, ...), ``valid_from`` and ``valid_to`` (the
    first column of ``order`` where the version and the next one start; NULL for the last) and
    ``seen``, the places in ``order`` of all rows that showed the version.
    ``rows_of_spans`` turns the result back into rows, so more of them can be added in any order.
    """
    state = [c for c in rows.columns if c not in key and c not in order]
    seen = F.array_sort(F.collect_set(F.struct(F.struct(*order).alias("at"), F.struct(*state).alias("state"))))
    records = rows.groupBy(*key).agg(seen.alias("seen"))
    starts = F.filter("seen", lambda row, i: (i == 0) | ~row["state"].eqNullSafe(F.get(F.col("seen"), i - 1)["state"]))

    def span(row, i):
        following = F.get(F.col("starts"), i + 1)
        shown = F.filter("seen", lambda s: (s >= row) & (following.isNull() | (s < following)))
        return F.struct(row["state"].alias("state"), (i + 1).alias("version"), row["at"][order[0]].alias("valid_from"),
                        following["at"][order[0]].alias("valid_to"), F.transform(shown, lambda s: s["at"]).alias("seen"))

    return (records.withColumn("starts", starts).select(*key, F.explode(F.transform("starts", span)).alias("v"))
            .select(*[F.col(c if c in key else f"v.state.{c}").alias(c) for c in rows.columns if c not in order],
                    *[f"v.{c}" for c in ("version", "valid_from", "valid_to", "seen")]))


def rows_of_spans(spans: DataFrame) -> DataFrame:
    """The distinct rows from which ``version_spans`` made ``spans``."""
    columns = [c for c in spans.columns if c not in ("version", "valid_from", "valid_to", "seen")]
    return spans.select(*columns, F.inline("seen"))
