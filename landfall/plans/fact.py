"""The arrivals fact table and the calendar (time) dimension.

The fact keeps every raw record, repeats and restatements included, with its
numeric codes truncated to integers, travel mode and visa category decoded
to names and both dates decoded from days since 1960-01-01. Year and Month
come from the record's own fields, not from the arrival date, so the fact
partitions line up with the monthly files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.functions import decode
from landfall.functions.calendar import calendar_fields
from landfall.sources import sinks, tables

log = logging.getLogger(__name__)

FACT_COLUMNS = (
    "immigration_id", "Year", "Month", "country_of_citizenship", "port_code",
    "mode_of_travel", "visa_type", "birth_year", "arrival_airline",
    "arrival_flightnumber", "arrival_date", "departure_date",
)
TIME_COLUMNS = ("sas_date", "year", "month", "day", "weekofyear", "quarter", "dayofweek")


def fact_columns(raw: DataFrame) -> list:
    """The twelve typed fact columns as expressions over raw arrival records."""
    return [
        decode.to_int("cicid").alias("immigration_id"),
        decode.to_int("i94yr").alias("Year"),
        decode.to_int("i94mon").alias("Month"),
        decode.to_int("i94cit").alias("country_of_citizenship"),
        F.col("i94port").alias("port_code"),
        decode.travel_mode("i94mode").alias("mode_of_travel"),
        decode.visa_category("i94visa").alias("visa_type"),
        decode.to_int("biryear").alias("birth_year"),
        F.col("airline").alias("arrival_airline"),
        F.col("fltno").alias("arrival_flightnumber"),
        decode.sas_date("arrdate").alias("arrival_date"),
        decode.sas_date("depdate").alias("departure_date"),
    ]


def decode_arrivals(raw: DataFrame, *keep: str) -> DataFrame:
    """Raw arrival records to fact rows; ``keep`` names raw columns carried along."""
    return raw.select(*fact_columns(raw), *[F.col(c) for c in keep])


def arrivals_fact(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    """The fact over the raw arrivals under a lake root."""
    return decode_arrivals(tables.arrivals(spark, root), *keep)


def time_dimension(raw: DataFrame) -> DataFrame:
    """One calendar row per distinct date seen as an arrival or departure date.

    Both dates come from one scan: each record yields its two decoded dates,
    which are deduplicated with a partial aggregate before the shuffle, and
    the calendar fields are computed only on the distinct dates.
    """
    dates = (raw.select(F.explode(F.array(decode.sas_date("arrdate"),
                                          decode.sas_date("depdate"))).alias("sas_date"))
                .where(F.col("sas_date").isNotNull())
                .distinct())
    return dates.select("sas_date", *calendar_fields(F.col("sas_date")))


def load_arrivals_fact(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Loads the fact into ``immigrations_table`` (partitioned by Year and Month) and reads it back.

    The raw records are read with their declared schema and counted while
    the table is written (an observed metric, so no extra pass); the count
    is logged. Months present in the input replace their stored partitions,
    so a rerun does not duplicate rows.
    """
    from landfall.plans.storage import fact_schema, store_fact
    from landfall.session import scratch_path
    path = output or scratch_path(spark, "immigrations_table")
    seen = Observation("arrivals_input")
    raw = tables.arrivals(spark, root).observe(seen, F.count(F.lit(1)).alias("rows"))
    fact = decode_arrivals(raw)
    store_fact(fact, path)
    log.info("arrivals rows read: %s", seen.get["rows"])
    return sinks.read_table(spark, path, fact_schema(fact))


def build_time_dimension(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Extends ``time_table`` (partitioned by year and month) with new dates and reads it back."""
    from landfall.plans.star import extend_time_table
    from landfall.session import scratch_path
    path = output or scratch_path(spark, "time_table")
    dims = time_dimension(tables.arrivals(spark, root))
    extend_time_table(spark, dims, path)
    return sinks.read_table(spark, path, dims.schema)


# Reference SQL (DuckDB dialect): the select list of the fact over a view named `arrivals`.
FACT_COLUMNS_SELECT = """
SELECT
  CASE WHEN isfinite(cicid) AND cicid > -2147483649 AND cicid < 2147483648
       THEN CAST(trunc(cicid) AS INTEGER) END AS immigration_id,
  CASE WHEN isfinite(i94yr) AND i94yr > -2147483649 AND i94yr < 2147483648
       THEN CAST(trunc(i94yr) AS INTEGER) END AS "Year",
  CASE WHEN isfinite(i94mon) AND i94mon > -2147483649 AND i94mon < 2147483648
       THEN CAST(trunc(i94mon) AS INTEGER) END AS "Month",
  CASE WHEN isfinite(i94cit) AND i94cit > -2147483649 AND i94cit < 2147483648
       THEN CAST(trunc(i94cit) AS INTEGER) END AS country_of_citizenship,
  i94port AS port_code,
  CASE WHEN i94mode = 1 THEN 'Air' WHEN i94mode = 2 THEN 'Sea'
       WHEN i94mode = 3 THEN 'Land' ELSE 'Unknown' END AS mode_of_travel,
  CASE WHEN i94visa IS NULL THEN 'Not Reported' WHEN i94visa = 1 THEN 'Business'
       WHEN i94visa = 2 THEN 'Pleasure' WHEN i94visa = 3 THEN 'Student'
       ELSE 'Unknown' END AS visa_type,
  CASE WHEN isfinite(biryear) AND biryear > -2147483649 AND biryear < 2147483648
       THEN CAST(trunc(biryear) AS INTEGER) END AS birth_year,
  airline AS arrival_airline,
  fltno AS arrival_flightnumber,
  CASE WHEN isfinite(arrdate) AND trunc(arrdate) BETWEEN -715509 AND 2936549
       THEN DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) END AS arrival_date,
  CASE WHEN isfinite(depdate) AND trunc(depdate) BETWEEN -715509 AND 2936549
       THEN DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) END AS departure_date
"""

LOAD_ARRIVALS_FACT_SQL = FACT_COLUMNS_SELECT + "FROM arrivals"

# The fact with each record's landing file and landing time kept.
ARRIVALS_FACT_WITH_SOURCE_SQL = FACT_COLUMNS_SELECT + ", landing_file, landed_at FROM arrivals"

BUILD_TIME_DIMENSION_SQL = f"""
WITH fact AS ({LOAD_ARRIVALS_FACT_SQL}),
dates AS (
  SELECT arrival_date AS d FROM fact WHERE arrival_date IS NOT NULL
  UNION
  SELECT departure_date FROM fact WHERE departure_date IS NOT NULL)
SELECT d AS sas_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS weekofyear,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS dayofweek
FROM dates
"""
