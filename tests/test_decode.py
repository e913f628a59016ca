"""Edge cases of the column decoders, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.functions import calendar, codes, decode, geo

NAN, INF = float("nan"), float("inf")


def one_col(spark, values, type_="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_sas_date_edges(spark):
    values = [0.0, -0.9, -1.0, 20545.0, 20545.9, 2936549.0, 2936550.0, -715509.0, -715510.0,
              NAN, INF, -INF, None, 1e12]
    got = [r[0] for r in one_col(spark, values).select(decode.sas_date("x")).collect()]
    epoch = dt.date(1960, 1, 1)
    assert got == [epoch, epoch, dt.date(1959, 12, 31), dt.date(2016, 4, 1), dt.date(2016, 4, 1),
                   dt.date(9999, 12, 31), None, dt.date(1, 1, 1), None, None, None, None, None, None]


def test_sas_date_matches_python_arithmetic(spark):
    values = [float(v) + f for v in range(-40000, 40000, 997) for f in (0.0, 0.5)]
    got = [r[0] for r in one_col(spark, values).select(decode.sas_date("x")).collect()]
    assert got == [dt.date(1960, 1, 1) + dt.timedelta(days=int(v)) for v in values]


def test_travel_mode(spark):
    got = [r[0] for r in one_col(spark, [1.0, 2.0, 3.0, 9.0, 1.5, None, NAN])
           .select(decode.travel_mode("x")).collect()]
    assert got == ["Air", "Sea", "Land", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_visa_category(spark):
    got = [r[0] for r in one_col(spark, [1.0, 2.0, 3.0, None, 4.0, NAN])
           .select(decode.visa_category("x")).collect()]
    assert got == ["Business", "Pleasure", "Student", "Not Reported", "Unknown", "Unknown"]


def test_to_int_truncates_and_nulls_dirty_values(spark):
    got = [r[0] for r in one_col(spark, [2.7, -2.7, NAN, INF, 3e9, None, 2147483647.9])
           .select(decode.to_int("x")).collect()]
    assert got == [2, -2, None, None, None, None, 2147483647]


def test_admitted_until(spark):
    got = [r[0] for r in one_col(spark, ["04302016", "02302016", "00000000", "D/S", None,
                                         "1231201", "12312016x"], "string")
           .select(decode.admitted_until("x")).collect()]
    assert got == [dt.date(2016, 4, 30), None, None, None, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 5, 6, 23, 30, tzinfo=dt.timezone.utc),)],
                               "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(decode.utc_date("t")).first()[0] == dt.date(2016, 5, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sql_functions(spark):
    decode.register_sql_functions(spark)
    row = spark.sql("SELECT datetime_from_sas(20545.9D), convert_mode(2D), convert_visatype(NULL),"
                    " convert_visatype(3D), datetime_from_sas(2936550D)").first()
    assert tuple(row) == (dt.date(2016, 4, 1), "Sea", "Not Reported", "Student", None)


def test_feet_to_metres(spark):
    got = [r[0] for r in one_col(spark, [0, 1, 13, 1250, -100, None], "int")
           .select(geo.feet_to_metres(F.col("x"))).collect()]
    assert got == [0, 1, 4, 381, -30, None]


@pytest.mark.parametrize("text,lon,lat", [
    ("-73.5, 40.25", -73.5, 40.25), ("-73.5", -73.5, None), ("x,y", None, None),
    (None, None, None), (" 12.5 ,  -3", 12.5, -3.0),
])
def test_coordinates(spark, text, lon, lat):
    df = spark.createDataFrame([(text,)], "c string")
    row = df.select(geo.parse_float(geo.longitude_text(F.col("c"))),
                    geo.parse_float(geo.latitude_text(F.col("c")))).first()
    assert row[0] == (None if lon is None else pytest.approx(lon))
    assert row[1] == (None if lat is None else pytest.approx(lat))


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2016, 4, 3),)], "d date")
    rows = df.select(*calendar.calendar_fields(F.col("d")),
                     calendar.week_start(F.col("d")).alias("ws")).collect()
    assert tuple(rows[0]) == (2016, 1, 1, 53, 1, 6, dt.date(2015, 12, 28))
    assert tuple(rows[1]) == (2016, 4, 3, 13, 2, 1, dt.date(2016, 3, 28))


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (51.5, 0.0, 40.7, -74.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.haversine_km(*[F.col(c) for c in "abcd"])).collect()]
    assert got[0] == pytest.approx(111.19, abs=0.01)
    assert got[1] == pytest.approx(5570, rel=0.01)


def test_code_flags(spark):
    df = spark.createDataFrame([("NY",), (" NY",), ("ny",), (None,), ("MEXICO",)], "s string")
    assert [r[0] for r in df.select(codes.is_us_state(F.col("s"))).collect()] == \
        [True, True, False, False, False]
    cities = spark.createDataFrame([(None,), ("No PORT Code",), ("Collapsed (ABC)",), ("BOSTON",)],
                                   "c string")
    assert [r[0] for r in cities.select(codes.is_placeholder_port(F.col("c"))).collect()] == \
        [True, True, True, False]
