"""Approximate and sampled jobs against exact answers computed here."""

import math

from pyspark.sql import functions as F

from tests.oracle import bag
from landfall.functions import decode
from landfall.plans import approx, reports
from landfall.plans.fact import arrivals_fact
from landfall.sources import tables


def exact_visitors(spark, root):
    return {r.c: r.n for r in tables.arrivals(spark, root)
            .groupBy(decode.to_int("i94cit").alias("c"))
            .agg(F.count_distinct(decode.to_long("admnum")).alias("n")).collect()}


def assert_within_five_percent(estimates, exact):
    assert set(estimates) == set(exact)
    for c, n in exact.items():
        assert abs(estimates[c] - n) <= 0.05 * n, (c, estimates[c], n)


def test_distinct_visitors_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in approx.approx_distinct_visitors_by_citizenship(spark, sf001).collect()}
    assert_within_five_percent(got, exact_visitors(spark, sf001))


def test_merged_monthly_sketches_keep_the_bound(spark, sf001):
    sketches = approx.visitor_sketches(tables.arrivals(spark, sf001))
    halves = [sketches.where(F.col("Month") <= 6), sketches.where(F.col("Month") > 6)]
    merged = approx.merge_visitor_sketches(halves[1].unionByName(halves[0]))
    assert_within_five_percent({r[0]: r[1] for r in merged.collect()}, exact_visitors(spark, sf001))


def test_stay_quantiles_positions(spark, sf001):
    got = {r.visa_type: r for r in approx.approx_stay_quantiles(spark, sf001).collect()}
    exact = {}
    for r in reports.stays(arrivals_fact(spark, sf001)).collect():
        exact.setdefault(r.visa_type, []).append(r.stay)
    assert set(got) == set(exact)
    for visa, values in exact.items():
        values.sort()
        n = len(values)
        assert got[visa].trips == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            want = math.ceil(q * n)
            v = got[visa][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= want <= hi + tol, (visa, q, v)


def test_top_flights_thresholds(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = {(r[0], r[1]): r[2] for r in approx.approx_top_flights(spark, root).collect()}
    flown = (arrivals_fact(spark, root).where(F.col("arrival_airline").isNotNull()
                                              & F.col("arrival_flightnumber").isNotNull()))
    n = flown.count()
    counts = {(r[0], r[1]): r[2] for r in flown.groupBy("arrival_airline", "arrival_flightnumber")
              .count().collect()}
    must = {k for k, c in counts.items() if c >= 0.005 * n}
    assert must <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.004 * n
        assert abs(est - counts[k]) <= 0.001 * n


def test_sample_is_stratified_and_repeatable(spark, sf001):
    a = approx.stratified_arrival_sample(spark, sf001)
    b = approx.stratified_arrival_sample(spark, sf001)
    assert bag(a) == bag(b)
    fact = arrivals_fact(spark, sf001)
    # Every sampled row is a fact row, no more often than in the fact.
    assert a.exceptAll(fact).count() == 0
    sizes = {(r.Year, r.Month): r["count"] for r in a.groupBy("Year", "Month").count().collect()}
    for r in fact.groupBy("Year", "Month").count().collect():
        n = r["count"]
        k = sizes.get((r.Year, r.Month), 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.0099) + 1


def test_heavy_flights_on_built_rows(spark):
    # Made-up flights: AA 1 carries 50 of 1000 flown arrivals, BB 2 carries 4, the rest are tiny.
    rows = [("AA", "1")] * 50 + [("BB", "2")] * 4 + [("CC", str(i)) for i in range(946)]
    rows += [(None, "9")] * 30 + [("DD", None)] * 30  # not flown: left out of N
    fact = spark.createDataFrame(rows, "arrival_airline string, arrival_flightnumber string")
    got = {(r[0], r[1]): r[2] for r in approx.heavy_flights(fact).collect()}
    assert got == {("AA", "1"): 50}
    assert approx.heavy_flights(fact, 0.004).count() == 2
