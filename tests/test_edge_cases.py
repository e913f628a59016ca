"""Edge cases of reading, the time dimension and the city correlation, on rows built here.

Cities, codes and records are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.plans import quality
from landfall.plans.dimensions import demographics_dimension
from landfall.plans.fact import decode_arrivals, time_dimension
from landfall.plans.places import city_arrivals, correlate_foreign_born
from landfall.sources import tables
from tests.landing import record

D = dt.date
NAN = float("nan")


def raw(spark, rows):
    from landfall.sources.tables import ARRIVALS
    return spark.createDataFrame(rows, ARRIVALS)


def test_time_dimension_dedupes_and_skips_unconvertible(spark):
    rows = [record(1, 4, "AAA", D(2016, 4, 3), D(2016, 4, 3)),
            record(2, 4, "AAA", D(2016, 4, 3), D(2016, 4, 10)),
            record(3, 4, "AAA", None, None, arrdate=NAN, depdate=2936550.0)]
    got = [tuple(r) for r in time_dimension(raw(spark, rows)).orderBy("sas_date").collect()]
    assert got == [(D(2016, 4, 3), 2016, 4, 3, 13, 2, 1), (D(2016, 4, 10), 2016, 4, 10, 14, 2, 1)]


def test_fact_keeps_every_row_and_flight_zeros(spark):
    rows = [record(5, 4, "AAA", D(2016, 4, 1), None, fltno="00042"),
            record(5, 4, "AAA", D(2016, 4, 1), None, fltno="00042")]
    fact = decode_arrivals(raw(spark, rows)).collect()
    assert len(fact) == 2 and fact[0].arrival_flightnumber == "00042"
    assert fact[0].departure_date is None


def _demo(spark, rows):
    return spark.createDataFrame(rows, (
        "City string, State string, Median_Age double, Male_Population int, Female_Population int, "
        "Total_Population int, Number_of_Veterans int, Foreign_born int, "
        "Average_Household_Size double, State_Code string, Race string, Count int"))


def _city_row(city, state_code, foreign_born, race):
    return (city, "State", 30.0, 1, 1, 1000, 1, foreign_born, 2.0, state_code, race, 1)


def _correlation(spark, ports, demo_rows, fact_ports):
    dim = demographics_dimension(spark.createDataFrame(ports, "Code string, City string, State string"),
                                 _demo(spark, demo_rows))
    fact = spark.createDataFrame([(p,) for p in fact_ports], "port_code string")
    return correlate_foreign_born(city_arrivals(fact, dim)).first()


PORTS = [("P1", "ALPHA", "AA"), ("P2", "ALPHA", "AA"), ("P3", "BETA", "BB"), ("P4", "GAMMA", "CC")]
DEMO = [_city_row("Alpha", "AA", 100, "r1"), _city_row("Beta", "BB", 50, "r1"),
        _city_row("Gamma", "CC", 10, "r1")]
FACT = ["P1", "P2", "P2", "P3", "P9"]


def test_correlation_ignores_extra_race_rows(spark):
    base = _correlation(spark, PORTS, DEMO, FACT)
    more = _correlation(spark, PORTS, DEMO + [_city_row("Alpha", "AA", 100, "r2")], FACT)
    assert base.cities == more.cities == 3
    assert abs(base.correlation - more.correlation) < 1e-12
    # Arrivals 3, 1, 0 against 100, 50, 10: strongly positive.
    assert base.correlation > 0.9


def test_correlation_null_for_one_city_or_constant(spark):
    one = _correlation(spark, PORTS[:2], DEMO[:1], FACT)
    assert one.cities == 1 and one.correlation is None
    flat = _correlation(spark, PORTS, DEMO, ["P9"])
    assert flat.cities == 3 and flat.correlation is None


def test_city_without_arrivals_counts_zero(spark):
    dim = demographics_dimension(spark.createDataFrame(PORTS, "Code string, City string, State string"),
                                 _demo(spark, DEMO))
    got = {r.Port_City: r.arrivals for r in
           city_arrivals(spark.createDataFrame([("P3",)], "port_code string"), dim).collect()}
    assert got == {"ALPHA": 0, "BETA": 1, "GAMMA": 0}


def test_time_coverage_counts_missing_and_unused_dates(spark):
    from landfall.plans.quality import time_coverage
    rows = [record(1, 4, "AAA", D(2016, 4, 3), D(2016, 4, 10)),
            record(2, 4, "AAA", D(2016, 4, 3), None),
            record(3, 4, "AAA", D(2016, 4, 5), D(2016, 4, 3))]
    fact = decode_arrivals(raw(spark, rows))
    calendar = time_dimension(raw(spark, rows)).where(F.col("sas_date") != F.lit(D(2016, 4, 3)))
    extra = time_dimension(raw(spark, [record(9, 1, "AAA", D(2016, 1, 1))]))
    got = {r.check: r.violations for r in time_coverage(fact, calendar.unionByName(extra)).collect()}
    # 2016-04-03 is used by two arrivals and one departure but missing; 2016-01-01 is unused.
    assert got == {"arrival_date_missing": 2, "departure_date_missing": 1, "time_date_unused": 1}


def test_renamed_input_column_is_refused(spark, workdir):
    rows = spark.createDataFrame([record(1, 1, "AAA", dt.date(2016, 1, 5))], tables.ARRIVALS)
    rows.withColumnRenamed("arrdate", "arrival").write.parquet(f"{workdir}/renamed/arrivals.parquet")
    with pytest.raises(ValueError, match="arrdate"):
        tables.arrivals(spark, f"{workdir}/renamed")


def test_id_lookup_finds_the_truncated_number(spark, workdir):
    rows = [record(n, 1, "AAA", dt.date(2016, 1, 5)) for n in (-0.5, 0.0, 0.9, 1.0, 1.5, 2.0, -1.0, float("nan"))]
    spark.createDataFrame(rows, tables.ARRIVALS).write.parquet(f"{workdir}/ids/arrivals.parquet")
    assert [quality.arrival_by_id(spark, f"{workdir}/ids", n).count() for n in (-1, 0, 1, 2, 3)] == [1, 3, 2, 1, 0]
