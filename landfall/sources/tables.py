"""Declared schemas of the seven raw inputs and a reader for each.

Every reader applies the declared types, and refuses an input that lacks a
declared column: Spark would otherwise fill a renamed column with NULLs.
Numeric arrival fields are doubles, as the source format stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landfall.sources import sinks

S = T.StringType()
D = T.DoubleType()
I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ARRIVALS = _schema(
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D),
    ("i94port", S), ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D),
    ("i94bir", D), ("i94visa", D), ("dtadfile", S), ("visapost", S), ("occup", S),
    ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S), ("biryear", D),
    ("dtaddto", S), ("gender", S), ("airline", S), ("admnum", D), ("fltno", S),
    ("visatype", S), ("landing_file", S), ("landed_at", T.TimestampType()),
)

PORT_CODES = _schema(("Code", S), ("City", S), ("State", S))

# The port list as published in the star schema.
PORT_CODES_AS_DIMENSION = _schema(("Port_Code", S), ("Port_City", S), ("State_Code", S))

COUNTRY_CODES = _schema(("Code", T.LongType()), ("Country", S))

AIRPORT_CODES = _schema(
    ("ident", S), ("type", S), ("name", S), ("elevation_ft", I), ("continent", S),
    ("iso_country", S), ("iso_region", S), ("municipality", S), ("gps_code", S),
    ("iata_code", S), ("local_code", S), ("coordinates", S),
)

CITY_DEMOGRAPHICS = _schema(
    ("City", S), ("State", S), ("Median_Age", D), ("Male_Population", I),
    ("Female_Population", I), ("Total_Population", I), ("Number_of_Veterans", I),
    ("Foreign_born", I), ("Average_Household_Size", D), ("State_Code", S),
    ("Race", S), ("Count", I),
)

COUNTRY_TEMPERATURES = _schema(
    ("dt", T.DateType()), ("AverageTemperature", D),
    ("AverageTemperatureUncertainty", D), ("Country", S),
)

CITY_TEMPERATURES = _schema(
    ("dt", T.DateType()), ("AverageTemperature", D),
    ("AverageTemperatureUncertainty", D), ("City", S), ("Country", S),
    ("Latitude", S), ("Longitude", S),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "arrivals": ARRIVALS,
    "port_codes": PORT_CODES,
    "country_codes": COUNTRY_CODES,
    "airport_codes": AIRPORT_CODES,
    "city_demographics": CITY_DEMOGRAPHICS,
    "country_temperatures": COUNTRY_TEMPERATURES,
    "city_temperatures": CITY_TEMPERATURES,
}

INPUT_NAMES = tuple(INPUT_SCHEMAS)


def input_path(root: str, name: str) -> str:
    """Location of one raw input under a lake root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one raw input from ``<root>/<name>.parquet`` with its declared schema.

    Raises ValueError when the input lacks a declared column. Further columns
    are left out.
    """
    path, schema = input_path(root, name), INPUT_SCHEMAS[name]
    present = sinks.stored_columns(spark, path)
    if present is not None:
        lower = {c.lower() for c in present}
        if missing := [c for c in schema.fieldNames() if c.lower() not in lower]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "arrivals")


def port_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "port_codes")


def country_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "country_codes")


def airport_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "airport_codes")


def city_demographics(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "city_demographics")


def country_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "country_temperatures")


def city_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "city_temperatures")


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Names each raw input as a session view (arrivals, port_codes, ...) for SQL users.

    Jobs themselves pass DataFrames explicitly; the views are for ad hoc
    ``spark.sql`` over the same declared schemas.
    """
    for name in INPUT_NAMES:
        read_input(spark, root, name).createOrReplaceTempView(name)
    return list(INPUT_NAMES)
