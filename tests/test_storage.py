"""Stored fact: partition pruning, backfills, reruns of the star build."""

from landfall.sources import sinks
from collections import Counter
import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import bag
from landfall.plans import star, storage
from landfall.plans.fact import FACT_COLUMNS, arrivals_fact


def test_month_read_prunes_partitions(spark, sf0001, workdir):
    df = storage.arrivals_for_month(spark, sf0001, 2016, 7, store=f"{workdir}/fact")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "(Month#" in plan.split("PartitionFilters")[1]
    assert df.where((F.col("Month") != 7) | (F.col("Year") != 2016)).count() == 0


def test_backfill_leaves_other_days_alone(spark, sf0001, workdir):
    path = f"{workdir}/by_day"
    fact = arrivals_fact(spark, sf0001)
    fact.select(*FACT_COLUMNS).write.partitionBy("arrival_date").parquet(path)
    before_outside = (spark.read.parquet(path)
                      .where(~F.col("arrival_date").between("2016-04-01", "2016-04-30")
                             | F.col("arrival_date").isNull()).collect())
    # Damage one day inside the range (keep one of its rows); the backfill must restore it.
    day = dt.date(2016, 4, 10)
    storage.backfill_days(fact.where(F.col("arrival_date") == F.lit(day)).limit(1), path, day, day)
    assert spark.read.parquet(path).where(F.col("arrival_date") == F.lit(day)).count() == 1
    first = bag(storage.daily_backfill(spark, sf0001, store=path))
    second = bag(storage.daily_backfill(spark, sf0001, store=path))
    want = bag(fact.where(F.col("arrival_date").between("2016-04-01", "2016-04-30")))
    assert first == second == want
    after_outside = (spark.read.parquet(path)
                     .where(~F.col("arrival_date").between("2016-04-01", "2016-04-30")
                            | F.col("arrival_date").isNull()).collect())
    assert Counter(map(tuple, before_outside)) == Counter(map(tuple, after_outside))


def test_star_build_rerun_changes_nothing(spark, sf0001, workdir):
    out = f"{workdir}/star"
    first = star.build_star_schema(spark, sf0001, out).collect()
    second = star.build_star_schema(spark, sf0001, out).collect()
    assert Counter(first) == Counter(second)
    assert {r.table_name for r in first} == set(star.STAR_TABLES)
    audit = {r.source: r.rows for r in spark.read.parquet(f"{out}/_audit/input_rows").collect()}
    assert audit["arrivals"] == spark.read.parquet(f"{sf0001}/arrivals.parquet").count()


def test_quarantine_splits_rows_exactly(spark, sf0001, workdir):
    from landfall.plans import quality
    out = f"{workdir}/q"
    failing = quality.quarantine_invalid_arrivals(spark, sf0001, out).count()
    passing = spark.read.parquet(f"{out}/immigrations_table").count()
    assert failing + passing == spark.read.parquet(f"{sf0001}/arrivals.parquet").count()
    assert failing > 0 and passing > 0


def test_fact_and_time_loads_are_idempotent(spark, sf0001, workdir):
    from landfall.plans import fact
    f1 = bag(fact.load_arrivals_fact(spark, sf0001, f"{workdir}/fact"))
    f2 = bag(fact.load_arrivals_fact(spark, sf0001, f"{workdir}/fact"))
    assert f1 == f2 and sum(f1.values()) == spark.read.parquet(f"{sf0001}/arrivals.parquet").count()
    t1 = bag(fact.build_time_dimension(spark, sf0001, f"{workdir}/time"))
    t2 = bag(fact.build_time_dimension(spark, sf0001, f"{workdir}/time"))
    assert t1 == t2 and max(t1.values()) == 1


def test_backfill_empties_a_day_whose_rows_are_gone(spark, sf0001, workdir):
    fact = arrivals_fact(spark, sf0001)
    sinks.overwrite_partitioned(fact.select(*FACT_COLUMNS), workdir, ["arrival_date"])
    gone, start, end = dt.date(2016, 4, 3), dt.date(2016, 4, 1), dt.date(2016, 4, 5)
    stored = storage.read_days(spark, workdir, storage.fact_schema(fact), dt.date(2016, 1, 1), dt.date(2016, 12, 31))
    before = stored.where(F.col("arrival_date") != gone).count()
    assert stored.where(F.col("arrival_date") == gone).count() > 0
    storage.backfill_days(fact.where(F.col("arrival_date") != gone), workdir, start, end)
    after = storage.read_days(spark, workdir, storage.fact_schema(fact), dt.date(2016, 1, 1), dt.date(2016, 12, 31))
    assert after.where(F.col("arrival_date") == gone).count() == 0
    assert after.count() == before
