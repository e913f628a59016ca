"""The star schema from delimited text files. All values are made up for the tests."""

import datetime as dt
import os

import pytest

from landfall.plans import star
from landfall.sources import tables
from tests.landing import local, record

NASTY = ['a "quoted" name', "back\\slash\\", "comma, semi; colon", "line\nbreak", "crlf\r\nbreak", " blanks ", "", "NULL", "é\U0001f600", '"', "\\\""]


def write_text(path, names, rows, sep):
    """A header and one record per row; values quoted, NULL an empty unquoted field."""
    def field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.writelines(sep.join(map(field, row)) + "\n" for row in [names, *rows])


def raw_tables():
    day = dt.date(2013, 9, 1)
    return {
        "port_codes": [("P1", "Boston", "MA"), ("P2", "", None), (None, None, ""), *((f"N{i}", t, t) for i, t in enumerate(NASTY))],
        "country_codes": [(1, "Norland"), (2, ""), *((10 + i, t) for i, t in enumerate(NASTY))],
        "airport_codes": [("A1", "small_airport", t, -100, "NA", "US", "US-MA", t, None, "P1", "", "-71.5, 42.25") for t in NASTY],
        "city_demographics": [("BOSTON", t, 31.7, None, 2, 3, 4, 5, 2.35, "ma", t, 7) for t in NASTY],
        "country_temperatures": [(day, 1.25, None, "NORLAND"), (day, 1e-7, 0.1, ""), (dt.date(1743, 11, 1), 3.0, 1.0, "Norland")],
        "city_temperatures": [(day, None, 0.5, "BOSTON", "United States", "42.59N", "72.00W"), (day, 2.5, 0.5, "", "United States", "", "")],
    }


def test_empty_inputs_give_empty_tables(spark, workdir):
    inputs = {name: spark.createDataFrame([], schema) for name, schema in tables.INPUT_SCHEMAS.items()}
    for run in range(2):
        built = star.write_star(spark, inputs, f"{workdir}/star")
        assert {name: table.count() for name, table in built.items()} == dict.fromkeys(star.STAR_TABLES, 0)
    assert star.missing_values(built).where("rows = 0 AND missing = 0").count() == 60


def test_text_files_without_rows(spark, workdir):
    files = {name: f"{local(workdir)}/{name}.csv" for name in raw_tables()}
    for name, path in files.items():
        write_text(path, tables.INPUT_SCHEMAS[name].fieldNames(), [], ",")
    missing = star.build_star_from_csv(spark, spark.createDataFrame([], tables.ARRIVALS), files, f"{workdir}/star", dict.fromkeys(files, ","))
    assert missing.where("rows = 0 AND missing = 0").count() == missing.count() == 60
    assert spark.read.parquet(f"{workdir}/star/_audit/input_columns").where("rows = 0").count() == 40
