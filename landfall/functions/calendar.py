"""Calendar fields of a date column, as the time dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_fields(d: Column, prefix: str = "") -> list[Column]:
    """year, month, day, ISO weekofyear, quarter and dayofweek (Sunday 1) of a date."""
    return [
        F.year(d).alias(f"{prefix}year"),
        F.month(d).alias(f"{prefix}month"),
        F.dayofmonth(d).alias(f"{prefix}day"),
        F.weekofyear(d).alias(f"{prefix}weekofyear"),
        F.quarter(d).alias(f"{prefix}quarter"),
        F.dayofweek(d).alias(f"{prefix}dayofweek"),
    ]


def week_start(d: Column) -> Column:
    """The Monday on or before a date, so a week spanning New Year stays one week."""
    return F.date_trunc("week", d).cast("date")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(later, earlier)


def years_between(first: str, last: str) -> Column:
    """Difference of two year columns; NULL where it is no int, so extreme years fail no job."""
    return F.try_subtract(F.col(last).cast("bigint"), F.col(first).cast("bigint")).try_cast("int")
