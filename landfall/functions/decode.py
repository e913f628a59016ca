"""Decoders of raw arrival fields into typed fact columns.

The raw records store numbers as doubles and dates as days since 1960-01-01.
Every decoder is a Catalyst expression; dirty values (NaN, infinity, values
outside the target range) become NULL instead of failing an ANSI cast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SAS_EPOCH = _dt.date(1960, 1, 1)
# Day offsets from the epoch that land on 0001-01-01 and 9999-12-31.
SAS_MIN_DAYS = _dt.date(1, 1, 1).toordinal() - SAS_EPOCH.toordinal()
SAS_MAX_DAYS = _dt.date(9999, 12, 31).toordinal() - SAS_EPOCH.toordinal()

# Travel mode codes and their names.
TRAVEL_MODES = {1: "Air", 2: "Sea", 3: "Land"}
# Visa category codes and their names.
VISA_CATEGORIES = {1: "Business", 2: "Pleasure", 3: "Student"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Double to int, truncating toward zero; NaN, infinite or out of range is NULL."""
    return _col(c).try_cast("int")


def to_long(c: Column | str) -> Column:
    """Double to bigint, truncating toward zero; NaN, infinite or out of range is NULL."""
    return _col(c).try_cast("bigint")


def sas_date(c: Column | str) -> Column:
    """Days since 1960-01-01 (truncated toward zero) as a date; NULL outside years 1-9999."""
    days = to_int(c)
    return F.when(days.between(SAS_MIN_DAYS, SAS_MAX_DAYS),
                  F.date_add(F.lit(SAS_EPOCH), days))


def travel_mode(c: Column | str) -> Column:
    """1 Air, 2 Sea, 3 Land; anything else, NULL included, is Unknown."""
    c = _col(c)
    (first, first_name), *rest = TRAVEL_MODES.items()
    expr = F.when(c == first, first_name)
    for code, name in rest:
        expr = expr.when(c == code, name)
    return expr.otherwise("Unknown")


def visa_category(c: Column | str) -> Column:
    """NULL is Not Reported; 1 Business, 2 Pleasure, 3 Student; anything else Unknown."""
    c = _col(c)
    expr = F.when(c.isNull(), "Not Reported")
    for code, name in VISA_CATEGORIES.items():
        expr = expr.when(c == code, name)
    return expr.otherwise("Unknown")


def date_of_digits(c: Column | str, form: str) -> Column:
    """A text of eight digits as a date in the given form, NULL when they form no real date."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, form))


def admitted_until(c: Column | str) -> Column:
    """An MMDDYYYY text as a date when it is eight digits forming a real date, else NULL."""
    return date_of_digits(c, "MMddyyyy")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def register_sql_functions(spark: SparkSession) -> None:
    """Makes the decoders callable from SQL as temporary functions.

    ``datetime_from_sas(x)``, ``convert_mode(x)`` and ``convert_visatype(x)``
    are SQL functions whose bodies are the native expressions above, so SQL
    users get the same results without a Python round trip per row.
    """
    mode_cases = " ".join(f"WHEN x = {k} THEN '{v}'" for k, v in TRAVEL_MODES.items())
    visa_cases = " ".join(f"WHEN x = {k} THEN '{v}'" for k, v in VISA_CATEGORIES.items())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION datetime_from_sas(x DOUBLE) RETURNS DATE RETURN "
        f"CASE WHEN try_cast(x AS INT) BETWEEN {SAS_MIN_DAYS} AND {SAS_MAX_DAYS} "
        f"THEN date_add(DATE'{SAS_EPOCH.isoformat()}', try_cast(x AS INT)) END")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION convert_mode(x DOUBLE) RETURNS STRING RETURN "
        f"CASE {mode_cases} ELSE 'Unknown' END")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION convert_visatype(x DOUBLE) RETURNS STRING RETURN "
        f"CASE WHEN x IS NULL THEN 'Not Reported' {visa_cases} ELSE 'Unknown' END")
