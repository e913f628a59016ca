"""Temperature series: coverage, normals, anomalies, trends, gap filling.

A station is (City, Country, Latitude, Longitude); city names repeat across
stations and countries. Each series is bounded by the calendar (one reading
a month), so per-station windows never grow with the number of stations.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.geo import degrees, latitude_text, longitude_text, parse_double
from landfall.operators.interpolate import interpolate_linear
from landfall.operators.lookup import broadcast_if_small
from landfall.operators.nearest import nearest_of
from landfall.operators.ranking import latest_per_key
from landfall.plans.dimensions import RECENT_AFTER, US_COUNTRY_NAME, port_airports
from landfall.plans.fact import LOAD_ARRIVALS_FACT_SQL, arrivals_fact
from landfall.sources import tables

STATION = ("City", "Country", "Latitude", "Longitude")
# The climate normal period, inclusive.
NORMALS_FROM = _dt.date(2000, 1, 1)
NORMALS_TO = _dt.date(2013, 12, 31)
# Years eligible for trend estimation, inclusive, and the fewest complete years used.
TREND_FIRST_YEAR, TREND_LAST_YEAR, TREND_MIN_YEARS = 1980, 2012, 10


def _normal_period_readings(temps: DataFrame) -> DataFrame:
    return (temps.where(F.col("dt").between(F.lit(NORMALS_FROM), F.lit(NORMALS_TO))
                        & F.col("AverageTemperature").isNotNull())
            .select(*STATION, "dt", "AverageTemperature").distinct())


def station_normals(temps: DataFrame) -> DataFrame:
    """Mean temperature per station and calendar month over 2000-2013."""
    return (_normal_period_readings(temps)
            .groupBy(*STATION, F.month("dt").alias("month"))
            .agg(F.count_distinct("dt").alias("readings"),
                 F.avg("AverageTemperature").alias("mean_temperature")))


def city_climate_normals(spark: SparkSession, root: str) -> DataFrame:
    return station_normals(tables.city_temperatures(spark, root))


def nearest_station_climate(ports: DataFrame, airports: DataFrame, temps: DataFrame) -> DataFrame:
    """Monthly normals of the station nearest to each open US airport that matches a port.

    Stations of any country count if they have normals and readable coordinates; on equal
    distances, the first by name, country and coordinates. No distance is too large.
    """
    normals = station_normals(temps)
    stations = (normals.select(*STATION).distinct()
                .withColumns({"lat": degrees(F.col("Latitude"), 90, "N", "S"), "lon": degrees(F.col("Longitude"), 180, "E", "W")})
                .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    located = port_airports(ports, airports).select(
        "ident", "Port_Code", parse_double(latitude_text(F.col("coordinates"))).alias("lat"),
        parse_double(longitude_text(F.col("coordinates"))).alias("lon")).where("abs(lat) <= 90 AND abs(lon) <= 180")
    nearest = nearest_of(located, stations, STATION, "lat", "lon")
    return nearest.join(normals, list(STATION)).select("ident", "Port_Code", *STATION, "distance_km", "month", "mean_temperature")


def airport_station_climate(spark: SparkSession, root: str) -> DataFrame:
    """The usual monthly temperatures at each arrival airport's nearest weather station."""
    return nearest_station_climate(tables.port_codes(spark, root), tables.airport_codes(spark, root),
                                   tables.city_temperatures(spark, root))


def city_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each 2000-2013 station reading minus the station's normal for its month."""
    temps = tables.city_temperatures(spark, root)
    readings = _normal_period_readings(temps)
    normals = station_normals(temps).select(*STATION, "month", "mean_temperature")
    return (readings.withColumn("month", F.month("dt"))
            .join(normals, [*STATION, "month"])
            .select(*STATION, "dt", F.col("AverageTemperature").alias("temperature"),
                    (F.col("AverageTemperature") - F.col("mean_temperature")).alias("anomaly")))


def latest_station_reading(spark: SparkSession, root: str) -> DataFrame:
    """Every station's newest reading since 2000; ties and NULL readings kept."""
    temps = tables.city_temperatures(spark, root).where(F.col("dt") > F.lit(RECENT_AFTER))
    latest = latest_per_key(temps, list(STATION), "dt")
    return latest.select(*STATION, F.col("dt").alias("LastMeasuredDate"), "AverageTemperature",
                         "AverageTemperatureUncertainty").distinct()


def temperature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Span, present and missing readings and newest usable date of each country series."""
    t = F.col("AverageTemperature")
    return (tables.country_temperatures(spark, root).groupBy("Country")
            .agg(F.min("dt").alias("first_date"), F.max("dt").alias("last_date"),
                 F.count_if(t.isNotNull()).alias("readings"),
                 F.count_if(t.isNull()).alias("missing"),
                 F.max(F.when(t.isNotNull(), F.col("dt"))).alias("last_valid_date")))


def warming_trend(temps: DataFrame) -> DataFrame:
    """Least-squares warming per decade over complete years (all 12 months) 1980-2012."""
    monthly = (temps.where(F.col("AverageTemperature").isNotNull()
                           & F.year("dt").between(TREND_FIRST_YEAR, TREND_LAST_YEAR))
               .groupBy("Country", "dt")
               .agg(F.sum_distinct("AverageTemperature").alias("_s"),
                    F.count_distinct("AverageTemperature").alias("_n"))
               .select("Country", "dt", (F.col("_s") / F.col("_n")).alias("value")))
    yearly = (monthly.groupBy("Country", F.year("dt").alias("year"))
              .agg(F.count_distinct(F.month("dt")).alias("months"), F.avg("value").alias("mean"))
              .where(F.col("months") == 12))
    return (yearly.groupBy("Country")
            .agg(F.count(F.lit(1)).alias("years"),
                 (F.regr_slope("mean", "year") * 10).alias("slope_per_decade"))
            .where(F.col("years") >= TREND_MIN_YEARS))


def country_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    return warming_trend(tables.country_temperatures(spark, root))


def temperature_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Station series with missing months filled by interpolation in days."""
    temps = tables.city_temperatures(spark, root).select(*STATION, "dt", "AverageTemperature").distinct()
    return interpolate_linear(temps, list(STATION), "dt", "AverageTemperature",
                              out_col="temperature", flag_col="filled").select(
        *STATION, "dt", "temperature", "filled")


def city_month_normals(temps: DataFrame) -> DataFrame:
    """Mean 2000-2013 reading per upper-cased US city name and calendar month."""
    us = temps.where(F.col("Country") == US_COUNTRY_NAME)
    return (_normal_period_readings(us)
            .groupBy(F.upper("City").alias("_city"), F.month("dt").alias("Month"))
            .agg(F.avg("AverageTemperature").alias("normal_temperature")))


def arrivals_vs_climate(spark: SparkSession, root: str) -> DataFrame:
    """Each port's arrivals per calendar month beside its city's usual temperature then."""
    counts = (arrivals_fact(spark, root)
              .where(F.col("port_code").isNotNull() & F.col("Month").isNotNull())
              .groupBy("port_code", "Month").agg(F.count(F.lit(1)).alias("arrivals")))
    cities = tables.port_codes(spark, root).select(F.col("Code").alias("port_code"),
                                                   F.upper("City").alias("_city"))
    normals = city_month_normals(tables.city_temperatures(spark, root))
    return (counts.join(broadcast_if_small(cities), "port_code", "left")
            .join(normals, ["_city", "Month"], "left")
            .select("port_code", "Month", "arrivals", "normal_temperature"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NORMAL_READINGS = """
n_r AS (SELECT DISTINCT City, Country, Latitude, Longitude, dt, AverageTemperature
        FROM city_temperatures
        WHERE dt BETWEEN DATE '2000-01-01' AND DATE '2013-12-31' AND AverageTemperature IS NOT NULL)"""

CITY_CLIMATE_NORMALS_SQL = f"""WITH {_NORMAL_READINGS}
SELECT City, Country, Latitude, Longitude, CAST(month(dt) AS INTEGER) AS month,
       count(DISTINCT dt) AS readings, avg(AverageTemperature) AS mean_temperature
FROM n_r GROUP BY ALL
"""

CITY_TEMPERATURE_ANOMALY_SQL = f"""WITH {_NORMAL_READINGS},
n AS (SELECT City, Country, Latitude, Longitude, month(dt) AS m, avg(AverageTemperature) AS mt
      FROM n_r GROUP BY ALL)
SELECT r.City, r.Country, r.Latitude, r.Longitude, r.dt, r.AverageTemperature AS temperature,
       r.AverageTemperature - n.mt AS anomaly
FROM n_r r JOIN n USING (City, Country, Latitude, Longitude) WHERE n.m = month(r.dt)
"""

LATEST_STATION_READING_SQL = """
WITH r AS (SELECT * FROM city_temperatures WHERE dt > DATE '1999-12-31'),
m AS (SELECT City, Country, Latitude, Longitude, max(dt) AS md FROM r GROUP BY ALL)
SELECT DISTINCT r.City, r.Country, r.Latitude, r.Longitude, r.dt AS LastMeasuredDate,
       r.AverageTemperature, r.AverageTemperatureUncertainty
FROM r JOIN m USING (City, Country, Latitude, Longitude) WHERE r.dt = m.md
"""

TEMPERATURE_COVERAGE_SQL = """
SELECT Country, min(dt) AS first_date, max(dt) AS last_date,
       count(*) FILTER (WHERE AverageTemperature IS NOT NULL) AS readings,
       count(*) FILTER (WHERE AverageTemperature IS NULL) AS missing,
       max(dt) FILTER (WHERE AverageTemperature IS NOT NULL) AS last_valid_date
FROM country_temperatures GROUP BY Country
"""

COUNTRY_WARMING_TREND_SQL = """
WITH m AS (SELECT Country, dt, avg(DISTINCT AverageTemperature) AS v FROM country_temperatures
           WHERE AverageTemperature IS NOT NULL AND year(dt) BETWEEN 1980 AND 2012 GROUP BY ALL),
y AS (SELECT Country, year(dt) AS yr, avg(v) AS mean FROM m GROUP BY ALL
      HAVING count(DISTINCT month(dt)) = 12)
SELECT Country, count(*) AS years, 10 * regr_slope(mean, yr) AS slope_per_decade
FROM y GROUP BY Country HAVING count(*) >= 10
"""

TEMPERATURE_GAP_FILL_SQL = """
WITH s AS (SELECT DISTINCT City, Country, Latitude, Longitude, dt, AverageTemperature FROM city_temperatures),
k AS (SELECT * FROM s WHERE AverageTemperature IS NOT NULL),
j AS (
  SELECT s.*,
    (SELECT max(k.dt) FROM k WHERE k.City = s.City AND k.Country = s.Country AND k.Latitude = s.Latitude
       AND k.Longitude = s.Longitude AND k.dt < s.dt) AS bd,
    (SELECT min(k.dt) FROM k WHERE k.City = s.City AND k.Country = s.Country AND k.Latitude = s.Latitude
       AND k.Longitude = s.Longitude AND k.dt > s.dt) AS ad
  FROM s),
v AS (
  SELECT j.*, b.AverageTemperature AS bv, a.AverageTemperature AS av FROM j
  LEFT JOIN k b ON b.City = j.City AND b.Country = j.Country AND b.Latitude = j.Latitude
       AND b.Longitude = j.Longitude AND b.dt = j.bd
  LEFT JOIN k a ON a.City = j.City AND a.Country = j.Country AND a.Latitude = j.Latitude
       AND a.Longitude = j.Longitude AND a.dt = j.ad)
SELECT City, Country, Latitude, Longitude, dt,
  CASE WHEN AverageTemperature IS NOT NULL THEN AverageTemperature
       WHEN bd IS NOT NULL AND ad IS NOT NULL THEN bv + (av - bv) * (dt - bd) / (ad - bd) END AS temperature,
  (AverageTemperature IS NULL AND bd IS NOT NULL AND ad IS NOT NULL) AS filled
FROM v
"""

ARRIVALS_VS_CLIMATE_SQL = f"""WITH fact AS ({LOAD_ARRIVALS_FACT_SQL}), {_NORMAL_READINGS},
c AS (SELECT port_code, "Month", count(*) AS arrivals FROM fact
      WHERE port_code IS NOT NULL AND "Month" IS NOT NULL GROUP BY ALL),
n AS (SELECT upper(City) AS uc, month(dt) AS m, avg(AverageTemperature) AS t FROM n_r
      WHERE Country = 'United States' GROUP BY ALL)
SELECT c.port_code, c."Month", c.arrivals, n.t AS normal_temperature
FROM c LEFT JOIN port_codes p ON p.Code = c.port_code
LEFT JOIN n ON n.uc = upper(p.City) AND n.m = c."Month"
"""

AIRPORT_STATION_CLIMATE_SQL = f"""
WITH normals AS ({CITY_CLIMATE_NORMALS_SQL}),
s AS (SELECT DISTINCT City, Country, Latitude, Longitude,
             CAST(substr(Latitude, 1, length(Latitude) - 1) AS DOUBLE) * CASE WHEN Latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
             CAST(substr(Longitude, 1, length(Longitude) - 1) AS DOUBLE) * CASE WHEN Longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
      FROM normals WHERE regexp_matches(Latitude, '^[0-9]+([.][0-9]+)?[NS]$') AND regexp_matches(Longitude, '^[0-9]+([.][0-9]+)?[EW]$')),
a AS (SELECT a.ident, p.Code AS Port_Code, TRY_CAST(trim(split_part(coordinates, ',', 1), ' ') AS DOUBLE) AS lon,
             TRY_CAST(trim(split_part(coordinates, ',', 2), ' ') AS DOUBLE) AS lat
      FROM port_codes p JOIN airport_codes a ON p.Code = a.iata_code AND a.iso_region = 'US-' || trim(p.State, ' ')
      WHERE a.iso_country = 'US' AND a.type <> 'closed'),
d AS (SELECT a.ident, a.Port_Code, s.*,
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - a.lon) / 2), 2)))) AS distance_km
      FROM a JOIN s ON abs(a.lat) <= 90 AND abs(a.lon) <= 180 AND abs(s.lat) <= 90 AND abs(s.lon) <= 180),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY ident, Port_Code
      ORDER BY distance_km, City, Country, Latitude, Longitude) = 1)
SELECT n.ident, n.Port_Code, City, Country, Latitude, Longitude, n.distance_km, m.month, m.mean_temperature
FROM n JOIN normals m USING (City, Country, Latitude, Longitude)
"""
