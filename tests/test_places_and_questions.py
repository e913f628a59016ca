"""Nearest points of another set, temperature refreshes, SQL questions and delivered SAS files.

All places, readings and file contents are made up for the tests, but for the delivered files of the test tables.
"""

import datetime as dt
import io
import math
import os
import pathlib
import random

import pandas as pd
import pytest

from landfall.operators.nearest import nearest_of
from landfall.plans import dimensions, questions
from landfall.sources import sas, tables
from tests.landing import local
from tests.oracle import bag


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_of_another_set_equals_all_distances(spark):
    rng = random.Random(4)
    def place(spread):
        return round(rng.uniform(-spread, spread), 2), round(rng.uniform(-2 * spread, 2 * spread), 2)
    queries = [(i, *place(rng.choice([1, 40, 90]))) for i in range(60)]
    points = [(f"p{i % 17}", i, *place(rng.choice([1, 40]))) for i in range(40)]
    points += [("a", 99, *points[0][2:]), ("a", 98, *points[1][2:])]       # two names in one place
    queries.append((60, *points[0][2:]))
    found = nearest_of(spark.createDataFrame(queries, "q int, lat double, lon double"),
                       spark.createDataFrame(points, "name string, number int, y double, x double").withColumnsRenamed({"y": "lat", "x": "lon"}),
                       ("name", "number"), "lat", "lon")
    result = {r.q: (r.name, r.number) for r in found.select("q", "name", "number").collect()}
    assert result == {q: min(points, key=lambda p: (round(distance((lat, lon), p[2:]), 9), p[:2]))[:2] for q, lat, lon in queries}
    assert nearest_of(spark.createDataFrame(queries, "q int, lat double, lon double"), spark.createDataFrame(
        [], "name string, lat double, lon double"), ("name",), "lat", "lon").count() == 0


def test_later_refreshes_leave_earlier_files_untouched(spark, workdir):
    ports = spark.createDataFrame([("P1", "BOSTON", "MA"), ("P2", "ERIE", "PA")], tables.PORT_CODES)
    def reading(month, city, value):
        return dt.date(2013, month, 1), value, 0.1, city, "United States", "1.0N", "1.0W"
    first = [reading(1, "Boston", 1.0), reading(1, "Erie", 5.0), reading(2, "Boston", None)]
    table = f"{local(workdir)}/history"
    def refresh(rows):
        dimensions.refresh_city_temperatures(spark, ports, spark.createDataFrame(rows, tables.CITY_TEMPERATURES), table)
        return {p: p.stat().st_mtime_ns for p in pathlib.Path(table).rglob("*.parquet")}
    before = refresh(first)
    after = refresh(first + [reading(3, "Erie", 7.0), reading(1, "Boston", 9.0)])
    assert before.items() < after.items()
    shown = {(r.refresh_date.month, r.Port_Code): (r.LastMeasuredDate.month, r.AverageTemperature)
             for r in spark.read.parquet(table).collect()}
    assert shown == {(1, "P1"): (1, 1.0), (1, "P2"): (1, 5.0), (2, "P1"): (2, None), (2, "P2"): (1, 5.0),
                     (3, "P1"): (2, None), (3, "P2"): (3, 7.0)}


def test_another_question_needs_no_code_and_leaves_the_session_alone(spark, sf0001):
    spark.range(3).createOrReplaceTempView("countries_view")
    answer = questions.ask(spark, sf0001, "SELECT convert_mode(1D) AS mode, count(*) AS n FROM p JOIN countries_view USING (Code)",
                           {"p": "country_codes", "countries_view": "country_codes"})
    assert tuple(answer.first()) == ("Air", tables.country_codes(spark, sf0001).count())
    assert spark.table("countries_view").count() == 3
    assert answer.sparkSession.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")


@pytest.fixture(scope="module")
def delivered(spark, data_dir):
    return sas.delivered_files(spark, os.path.join(data_dir, "sf0.001"))


def test_sas_files_load_whole_or_not_at_all(spark, workdir, delivered):
    good = delivered.where("file_id < 4")
    content = good.orderBy("file_id").first()["content"]
    broken = spark.createDataFrame([(901, "cut", content[:len(content) // 2]), (902, "page", b"<html>not found</html>"), (903, "none", b""),
                                    (904, "null", None)], delivered.schema)
    rows = sas.load_sas_files(spark, good.unionByName(broken), str(workdir))
    expected = {r["file_id"]: len(pd.read_sas(io.BytesIO(r["content"]), format="sas7bdat")) for r in good.collect()}
    assert {r["file_id"]: r["count"] for r in rows.groupBy("file_id").count().collect()} == expected
    report = {r["file_id"]: (r["records"], r["problem"] is None) for r in spark.read.parquet(f"{workdir}/_audit/sas_files").collect()}
    assert report == {i: (n, True) for i, n in expected.items()} | dict.fromkeys((901, 902, 903, 904), (0, False))


def test_sas_values_keep_leading_blanks_and_have_no_nan(spark, delivered):
    raw = sas.read_sas_files(delivered).where("problem IS NULL")
    assert raw.where("isnan(i94visa) OR isnan(depdate) OR fltno = '' OR fltno LIKE '% '").count() == 0
    assert raw.where("i94visa IS NULL OR depdate IS NULL").count() > 0
    assert bag(raw.limit(0)) == {}
