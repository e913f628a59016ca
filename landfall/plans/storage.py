"""Stored arrivals fact: month reads with partition pruning and day-range backfills.

The fact is stored as Parquet partitioned by Year and Month (or by
arrival_date for day-level maintenance). A read names its partitions in the
filter, so only their folders are listed and scanned; a backfill overwrites
only the partitions present in its rows, leaving every other day alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.plans.fact import FACT_COLUMNS, LOAD_ARRIVALS_FACT_SQL, arrivals_fact
from landfall.sources import sinks

FACT_PARTITIONS = ("Year", "Month")


def fact_schema(fact: DataFrame) -> T.StructType:
    return T.StructType([fact.schema[c] for c in FACT_COLUMNS])


def store_fact(fact: DataFrame, path: str) -> None:
    """Writes the fact partitioned by Year and Month, replacing only its months.

    Raw records arrive ordered by monthly landing file, so each input split
    holds essentially one month and is written as one file without a shuffle.
    """
    sinks.overwrite_partitions(fact.select(*FACT_COLUMNS), path, FACT_PARTITIONS, rebalance=False)


def read_fact_month(spark: SparkSession, path: str, schema: T.StructType, year: int,
                    month: int) -> DataFrame:
    """Every stored fact row of one year and month; only that partition is read."""
    return (sinks.read_table(spark, path, schema)
            .where((F.col("Year") == F.lit(year)) & (F.col("Month") == F.lit(month))))


def arrivals_for_month(spark: SparkSession, root: str, year: int = 2016, month: int = 7,
                       store: str | None = None) -> DataFrame:
    """One month of the fact stored under ``store``.

    Where nothing is stored yet (always without ``store``), the fact is stored first, by default in
    a fresh shared folder.
    """
    from landfall.session import scratch_path
    path = store or scratch_path(spark, "immigrations_table")
    fact = arrivals_fact(spark, root)
    if store is None or not sinks.table_exists(spark, store):
        store_fact(fact, path)
    return read_fact_month(spark, path, fact_schema(fact), year, month)


def backfill_days(fact: DataFrame, path: str, start: _dt.date, end: _dt.date) -> None:
    """Rewrites the day partitions from ``start`` to ``end`` with the fact's rows for them.

    Dynamic partition overwrite replaces the days that have rows in the
    range; stored days that have none left are overwritten with no rows. Rows without an arrival date are never selected, so their
    partition is untouched; rerunning gives the same table.
    """
    rows = fact.where(F.col("arrival_date").between(F.lit(start), F.lit(end)))
    sinks.overwrite_partitions(rows.select(*FACT_COLUMNS), path, ["arrival_date"])
    spark = fact.sparkSession
    stored = read_days(spark, path, fact_schema(fact), start, end).select("arrival_date").distinct()
    emptied = stored.join(rows.select("arrival_date").distinct(), "arrival_date", "left_anti").collect()
    for day in emptied:     # at most the days of the range
        no_rows = spark.createDataFrame([], fact_schema(fact)).drop("arrival_date")
        sinks.overwrite(no_rows, f"{path}/arrival_date={day.arrival_date}")


def read_days(spark: SparkSession, path: str, schema: T.StructType, start: _dt.date,
              end: _dt.date) -> DataFrame:
    return (sinks.read_table(spark, path, schema)
            .where(F.col("arrival_date").between(F.lit(start), F.lit(end))))


def daily_backfill(spark: SparkSession, root: str, start: _dt.date = _dt.date(2016, 4, 1),
                   end: _dt.date = _dt.date(2016, 4, 30), store: str | None = None) -> DataFrame:
    """Backfills a day-partitioned fact and returns the rewritten days' rows.

    Without ``store``, a day-partitioned fact is first laid down in a fresh
    shared folder from the same inputs, so the backfill has a table to update.
    """
    from landfall.session import scratch_path
    fact = arrivals_fact(spark, root)
    path = store
    if path is None:
        path = scratch_path(spark, "immigrations_by_day")
        sinks.overwrite_partitioned(fact.select(*FACT_COLUMNS), path, ["arrival_date"])
    backfill_days(fact, path, start, end)
    return read_days(spark, path, fact_schema(fact), start, end)


ARRIVALS_FOR_MONTH_SQL = f"""WITH fact AS ({LOAD_ARRIVALS_FACT_SQL})
SELECT * FROM fact WHERE "Year" = 2016 AND "Month" = 7
"""

DAILY_BACKFILL_SQL = f"""WITH fact AS ({LOAD_ARRIVALS_FACT_SQL})
SELECT * FROM fact WHERE arrival_date BETWEEN DATE '2016-04-01' AND DATE '2016-04-30'
"""
