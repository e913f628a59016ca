"""Analysts' questions in SQL over the raw inputs, under names of their own choosing.

A question runs in a session of its own. Its views and functions neither meet nor replace those of
the caller, and two questions may use one name for different inputs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.decode import register_sql_functions
from landfall.plans.fact import FACT_COLUMNS_SELECT
from landfall.sources import tables

# The names that analysts know, and the raw inputs behind them.
VIEWS = {"immigrations_view": "arrivals", "countries_view": "country_codes"}

TRAVEL_MODES_QUESTION = """
SELECT Country, mode_of_travel, visa_type, count(*) AS arrivals,
       min(arrival_date) AS first_arrival, max(departure_date) AS last_departure
FROM (SELECT c.Country, convert_mode(i94mode) AS mode_of_travel, convert_visatype(i94visa) AS visa_type,
             datetime_from_sas(arrdate) AS arrival_date, datetime_from_sas(depdate) AS departure_date
      FROM immigrations_view i JOIN countries_view c ON try_cast(i.i94cit AS INT) = c.Code)
GROUP BY Country, mode_of_travel, visa_type
"""


def ask(spark: SparkSession, root: str, question: str, views: Mapping[str, str] = VIEWS) -> DataFrame:
    """The answer to a SQL ``question`` over the raw inputs under ``root``.

    ``views`` maps each name in the question to an input. The code decoders (``convert_mode``,
    ``convert_visatype``, ``datetime_from_sas``) can be called in it. Settings are the caller's.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    register_sql_functions(session)
    for name, source in views.items():
        tables.read_input(session, root, source).createOrReplaceTempView(name)
    return session.sql(question)


def travel_modes_by_sql(spark: SparkSession, root: str, question: str = TRAVEL_MODES_QUESTION) -> DataFrame:
    """How each country's visitors travel, asked in SQL."""
    return ask(spark, root, question)


# The same in DuckDB.
TRAVEL_MODES_BY_SQL_SQL = f"""
SELECT c.Country, mode_of_travel, visa_type, count(*) AS arrivals, min(arrival_date) AS first_arrival,
       max(departure_date) AS last_departure
FROM ({FACT_COLUMNS_SELECT} FROM arrivals) JOIN country_codes c ON country_of_citizenship = c.Code GROUP BY ALL
"""
