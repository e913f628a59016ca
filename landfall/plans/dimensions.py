"""Dimension tables of the star schema: ports, countries, demographics, airports,
city temperatures, and two published airport and port lists.

Code lists are small and fixed in size and are broadcast after a size check;
the temperature series and airports are joined to them without shuffling the
larger side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.codes import is_placeholder_port, is_us_state
from landfall.functions.geo import (feet_to_metres, latitude_text, longitude_text,
                                    parse_float)
from landfall.operators.lookup import broadcast_if_small
from landfall.operators.ranking import latest_per_key
from landfall.sources import sinks, tables

# Readings must be after this date to count as recent.
RECENT_AFTER = _dt.date(1999, 12, 31)
US_COUNTRY_NAME = "United States"


# ---------------------------------------------------------------- ports

def port_dimension(ports: DataFrame) -> DataFrame:
    """The port list with descriptive names; values, placeholders and NULLs unchanged."""
    return ports.select(F.col("Code").alias("Port_Code"), F.col("City").alias("Port_City"),
                        F.col("State").alias("State_Code"))


def clean_ports(ports: DataFrame) -> DataFrame:
    """Port list with the state trimmed, a US flag and a placeholder flag."""
    return ports.select(F.col("Code").alias("Port_Code"), F.col("City").alias("Port_City"),
                        F.trim("State").alias("State_Code"),
                        is_us_state(F.col("State")).alias("is_us"),
                        is_placeholder_port(F.col("City")).alias("is_placeholder"))


def us_ports(ports: DataFrame) -> DataFrame:
    """Ports whose trimmed state is a US state code."""
    return ports.where(is_us_state(F.col("State")))


# ---------------------------------------------------------------- countries

def country_dimension(codes: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Each country code with its latest non-missing reading since 2000.

    The newest date is found per country name as written; every reading on it
    survives, so two readings on one date give two rows. Codes without a match
    keep one row with NULL measures.
    """
    readings = (temperatures.where((F.col("dt") > F.lit(RECENT_AFTER))
                                   & F.col("AverageTemperature").isNotNull()))
    latest = latest_per_key(readings, ["Country"], "dt").select(
        F.upper("Country").alias("_name"), F.col("dt").alias("LastMeasuredDate"),
        "AverageTemperature", "AverageTemperatureUncertainty")
    joined = codes.join(broadcast_if_small(latest),
                        F.upper(codes["Country"]) == latest["_name"], "left")
    return joined.select(F.col("Code").cast("int").alias("Country_code"), "Country",
                         "LastMeasuredDate", "AverageTemperature",
                         "AverageTemperatureUncertainty").distinct()


# ---------------------------------------------------------------- demographics

DEMOGRAPHICS_OUTPUT = (
    ("Port_Code", "Port_Code"), ("Port_City", "Port_City"), ("State_Code", "port_state"),
    ("State", "State"), ("Median_Age", "Median_Age"), ("Male_Population", "Male_Population"),
    ("Female_Population", "Female_Population"), ("Total_Population", "Total_Population"),
    ("Number_of_Veterans", "Number_of_Veterans"), ("Foreign_born", "Foreign_born"),
    ("Avg_Household_Size", "Average_Household_Size"), ("race", "Race"), ("Count", "Count"),
)


def demographics_dimension(ports: DataFrame, demographics: DataFrame) -> DataFrame:
    """City demographics, one row per race, for every port whose city and state match.

    Matching is on upper-cased city and state, untrimmed. Joined rows equal in
    every column of both sides collapse to one before the projection, so a
    repeated demographics row counts once.
    """
    p = port_dimension(ports).withColumnRenamed("State_Code", "port_state")
    cond = ((F.upper(p["Port_City"]) == F.upper(demographics["City"]))
            & (F.upper(p["port_state"]) == F.upper(demographics["State_Code"])))
    joined = broadcast_if_small(p).join(demographics, cond, "inner").distinct()
    return joined.select(*[F.col(src).alias(out) for out, src in DEMOGRAPHICS_OUTPUT])


# ---------------------------------------------------------------- airports

def open_us_airports(airports: DataFrame) -> DataFrame:
    """US airports whose type is known and not closed."""
    return airports.where((F.col("iso_country") == "US") & (F.col("type") != "closed"))


def port_airports(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """Open US airports with the columns of the port that they match by IATA code and state region.

    The match is case-sensitive: the port code equals the IATA code and the
    region equals 'US-' plus the port's trimmed state. Two airports with one
    IATA code give two rows.
    """
    p = port_dimension(ports)
    a = open_us_airports(airports)
    cond = ((p["Port_Code"] == a["iata_code"])
            & (a["iso_region"] == F.concat(F.lit("US-"), F.trim(p["State_Code"]))))
    return broadcast_if_small(p).join(a, cond, "inner")


def airport_dimension(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """Matched airports (see ``port_airports``) with elevations and coordinates as numbers."""
    elevation = F.coalesce(F.col("elevation_ft"), F.lit(0))
    return (port_airports(ports, airports).select(
        "Port_Code", "Port_City", "State_Code", "name", "type",
        elevation.alias("elevation_feet"), feet_to_metres(elevation).alias("elevation_metres"),
        "continent", "iso_country", "iso_region", "municipality", "gps_code", "iata_code",
        parse_float(longitude_text(F.col("coordinates"))).alias("longitude"),
        parse_float(latitude_text(F.col("coordinates"))).alias("latitude")))


def us_airport_list(airports: DataFrame) -> DataFrame:
    """Distinct US airports, closed ones included, with raw coordinate parts."""
    coords = F.col("coordinates")
    return (airports.where(F.col("iso_country") == "US").select(
        "ident", F.col("type").alias("airport_type"), "name", "elevation_ft",
        feet_to_metres(F.col("elevation_ft")).alias("elevation_metres"),
        "continent", "iso_country", "iso_region", "municipality", "gps_code", "iata_code",
        "local_code", longitude_text(coords).alias("longitude"),
        latitude_text(coords).alias("latitude")).distinct())


# ---------------------------------------------------------------- city temperatures

def city_temperature_dimension(ports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Each port's latest US city reading since 2000, matched on city name alone.

    The newest date is taken per city name as written, across all stations of
    that name, and NULL readings on it are kept. State is ignored, so ports
    of one name in several states share readings.
    """
    readings = temperatures.where((F.col("dt") > F.lit(RECENT_AFTER))
                                  & (F.col("Country") == US_COUNTRY_NAME))
    latest = latest_per_key(readings.select("City", "dt", "AverageTemperature",
                                            "AverageTemperatureUncertainty"), ["City"], "dt")
    return _port_readings(ports, latest)


def _port_readings(ports: DataFrame, readings: DataFrame, *keep: str) -> DataFrame:
    """Distinct readings of the cities that ports are named after, with ``keep`` carried along."""
    p = port_dimension(ports).where(F.col("Port_City").isNotNull())
    joined = broadcast_if_small(p).join(readings, F.upper(p["Port_City"]) == F.upper(readings["City"]))
    return joined.select(*keep, "Port_Code", "Port_City", F.col("dt").alias("LastMeasuredDate"),
                         "AverageTemperature", "AverageTemperatureUncertainty").distinct()


def city_temperature_refreshes(ports: DataFrame, temperatures: DataFrame, dates: list[_dt.date]) -> DataFrame:
    """What the port city temperatures showed on each of ``dates``, in ``refresh_date``.

    A city's newest readings stand until its next date with readings, so each set of readings is
    copied to the dates in its span, and no date is computed anew from the whole series.
    """
    readings = (temperatures.where((F.col("dt") > F.lit(RECENT_AFTER)) & (F.col("Country") == US_COUNTRY_NAME))
                .select("City", "dt", "AverageTemperature", "AverageTemperatureUncertainty").distinct())
    later = Window.partitionBy("City").orderBy(F.unix_date("dt")).rangeBetween(1, Window.unboundedFollowing)
    spans = readings.withColumn("next", F.min("dt").over(later))
    shown = F.filter(F.lit(dates).cast("array<date>"), lambda d: (d >= F.col("dt")) & (F.col("next").isNull() | (d < F.col("next"))))
    return _port_readings(ports, spans.withColumn("refresh_date", F.explode(shown)), "refresh_date")


def refresh_city_temperatures(spark: SparkSession, ports: DataFrame, temperatures: DataFrame, table: str) -> None:
    """Appends the refreshes that the history in ``table`` lacks, one for each date of a recent US reading.

    Earlier refreshes are never rewritten. Their dates are bounded by the calendar.
    """
    recent = temperatures.where((F.col("dt") > F.lit(RECENT_AFTER)) & (F.col("Country") == US_COUNTRY_NAME))
    dates = {r.dt for r in recent.select("dt").distinct().collect()}
    if sinks.table_exists(spark, table):
        dates -= {r.refresh_date for r in spark.read.parquet(table).select("refresh_date").distinct().collect()}
    if dates:
        sinks.overwrite_partitions(city_temperature_refreshes(ports, temperatures, sorted(dates)), table, ["refresh_date"])


# ---------------------------------------------------------------- jobs

def _written(spark: SparkSession, name: str, output: str | None) -> str:
    from landfall.session import scratch_path
    return output or scratch_path(spark, name)


def build_port_dimension(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the port dimension, replacing any earlier version, and reads it back."""
    path = _written(spark, "ports_table", output)
    dim = port_dimension(tables.port_codes(spark, root))
    sinks.overwrite(dim, path)
    return sinks.read_table(spark, path, dim.schema)


def build_country_dimension(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Writes Country_table, replacing the previous version, and reads it back."""
    path = _written(spark, "Country_table", output)
    dim = country_dimension(tables.country_codes(spark, root),
                            tables.country_temperatures(spark, root))
    sinks.overwrite(dim, path)
    return sinks.read_table(spark, path, dim.schema)


def build_demographics_dimension(spark: SparkSession, root: str, output: str | None = None,
                                 demographics: DataFrame | None = None) -> DataFrame:
    """Writes Demographics_table, replacing the previous version, and reads it back.

    ``demographics`` may come from elsewhere than ``root``, such as the delivered text file.
    """
    path = _written(spark, "Demographics_table", output)
    if demographics is None:
        demographics = tables.city_demographics(spark, root)
    dim = demographics_dimension(tables.port_codes(spark, root), demographics)
    sinks.overwrite(dim, path)
    return sinks.read_table(spark, path, dim.schema)


def build_airport_dimension(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Writes airports_table partitioned by State_Code, replacing the previous version."""
    path = _written(spark, "airports_table", output)
    dim = airport_dimension(tables.port_codes(spark, root), tables.airport_codes(spark, root))
    sinks.overwrite_partitioned(dim, path, ["State_Code"])
    return sinks.read_table(spark, path, dim.schema)


def build_city_temperature_dimension(spark: SparkSession, root: str,
                                     output: str | None = None) -> DataFrame:
    """Writes city_temperatures by replacement, so a rerun leaves it unchanged."""
    path = _written(spark, "city_temperatures", output)
    dim = city_temperature_dimension(tables.port_codes(spark, root),
                                     tables.city_temperatures(spark, root))
    sinks.overwrite(dim, path)
    return sinks.read_table(spark, path, dim.schema)


def city_temperature_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every refresh of the port city temperatures, appended to the history in ``output``."""
    path = _written(spark, "city_temperature_history", output)
    ports, readings = tables.port_codes(spark, root), tables.city_temperatures(spark, root)
    refresh_city_temperatures(spark, ports, readings, path)
    return sinks.read_table(spark, path, city_temperature_refreshes(ports, readings, []).schema)


def us_airports(spark: SparkSession, root: str) -> DataFrame:
    return us_airport_list(tables.airport_codes(spark, root))


def clean_port_lookup(spark: SparkSession, root: str) -> DataFrame:
    return clean_ports(tables.port_codes(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_US_STATES = "('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC','PR','GU','VI')"

BUILD_PORT_DIMENSION_SQL = "SELECT Code AS Port_Code, City AS Port_City, State AS State_Code FROM port_codes"

CLEAN_PORT_LOOKUP_SQL = f"""
SELECT Code AS Port_Code, City AS Port_City, trim(State, ' ') AS State_Code,
       coalesce(trim(State, ' ') IN {_US_STATES}, false) AS is_us,
       (City IS NULL OR City = 'No PORT Code' OR starts_with(City, 'Collapsed')) AS is_placeholder
FROM port_codes
"""

BUILD_COUNTRY_DIMENSION_SQL = """
WITH r AS (SELECT * FROM country_temperatures WHERE dt > DATE '1999-12-31' AND AverageTemperature IS NOT NULL),
l AS (SELECT * FROM r WHERE dt = (SELECT max(dt) FROM r r2 WHERE r2.Country = r.Country))
SELECT DISTINCT CAST(c.Code AS INTEGER) AS Country_code, c.Country, l.dt AS LastMeasuredDate,
       l.AverageTemperature, l.AverageTemperatureUncertainty
FROM country_codes c LEFT JOIN l ON upper(c.Country) = upper(l.Country)
"""

BUILD_DEMOGRAPHICS_DIMENSION_SQL = """
WITH j AS (SELECT DISTINCT p.Code, p.City AS pcity, p.State AS pstate, d.*
           FROM port_codes p JOIN city_demographics d
           ON upper(p.City) = upper(d.City) AND upper(p.State) = upper(d.State_Code))
SELECT Code AS Port_Code, pcity AS Port_City, pstate AS State_Code, State, Median_Age,
       Male_Population, Female_Population, Total_Population, Number_of_Veterans, Foreign_born,
       Average_Household_Size AS Avg_Household_Size, Race AS race, Count
FROM j
"""

_FLOAT_PART = "TRY_CAST(trim(split_part(coordinates, ',', {i}), ' ') AS FLOAT)"

BUILD_AIRPORT_DIMENSION_SQL = f"""
SELECT p.Code AS Port_Code, p.City AS Port_City, p.State AS State_Code, a.name, a.type,
       coalesce(a.elevation_ft, 0) AS elevation_feet,
       CAST(ceil(coalesce(a.elevation_ft, 0) * 0.3048::DECIMAL(5,4)) AS INTEGER) AS elevation_metres,
       a.continent, a.iso_country, a.iso_region, a.municipality, a.gps_code, a.iata_code,
       CASE WHEN strpos(coalesce(coordinates, ''), ',') > 0 OR coordinates IS NOT NULL
            THEN {_FLOAT_PART.format(i=1)} END AS longitude,
       CASE WHEN strpos(coordinates, ',') > 0 THEN {_FLOAT_PART.format(i=2)} END AS latitude
FROM port_codes p JOIN airport_codes a
  ON p.Code = a.iata_code AND a.iso_region = 'US-' || trim(p.State, ' ')
WHERE a.iso_country = 'US' AND a.type <> 'closed'
"""

US_AIRPORTS_SQL = """
SELECT DISTINCT ident, type AS airport_type, name, elevation_ft,
       CAST(ceil(elevation_ft * 0.3048::DECIMAL(5,4)) AS INTEGER) AS elevation_metres,
       continent, iso_country, iso_region, municipality, gps_code, iata_code, local_code,
       CASE WHEN coordinates IS NOT NULL THEN split_part(coordinates, ',', 1) END AS longitude,
       CASE WHEN strpos(coordinates, ',') > 0 THEN split_part(coordinates, ',', 2) END AS latitude
FROM airport_codes WHERE iso_country = 'US'
"""

BUILD_CITY_TEMPERATURE_DIMENSION_SQL = """
WITH r AS (SELECT * FROM city_temperatures WHERE dt > DATE '1999-12-31' AND Country = 'United States'),
l AS (SELECT * FROM r WHERE dt = (SELECT max(dt) FROM r r2 WHERE r2.City = r.City))
SELECT DISTINCT p.Code AS Port_Code, p.City AS Port_City, l.dt AS LastMeasuredDate,
       l.AverageTemperature, l.AverageTemperatureUncertainty
FROM port_codes p JOIN l ON upper(p.City) = upper(l.City)
WHERE p.City IS NOT NULL
"""

CITY_TEMPERATURE_HISTORY_SQL = """
WITH r AS (SELECT * FROM city_temperatures WHERE dt > DATE '1999-12-31' AND Country = 'United States'),
d AS (SELECT DISTINCT dt AS refresh_date FROM r),
newest AS (SELECT refresh_date, City, max(dt) AS dt FROM d JOIN r ON r.dt <= refresh_date GROUP BY ALL)
SELECT DISTINCT n.refresh_date, p.Code AS Port_Code, p.City AS Port_City, r.dt AS LastMeasuredDate,
       r.AverageTemperature, r.AverageTemperatureUncertainty
FROM newest n JOIN r ON r.City = n.City AND r.dt = n.dt JOIN port_codes p ON upper(p.City) = upper(r.City)
"""
