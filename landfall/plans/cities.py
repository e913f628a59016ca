"""Published profiles of arrival cities, and likely spellings of port cities that match no lookup.

Both start from the port list, which is fixed in size. Everything else is reduced to one row
per port, name or city before it meets the list, so that several ports, airports, readings or
races of one city never multiply a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.codes import US_STATE_CODES
from landfall.operators.lookup import broadcast_if_small
from landfall.operators.ranking import top_k_dense
from landfall.plans.climate import ARRIVALS_VS_CLIMATE_SQL, city_month_normals
from landfall.plans.dimensions import (BUILD_AIRPORT_DIMENSION_SQL, BUILD_DEMOGRAPHICS_DIMENSION_SQL, RECENT_AFTER,
                                       US_COUNTRY_NAME, demographics_dimension, port_airports, port_dimension, us_ports)
from landfall.plans.fact import LOAD_ARRIVALS_FACT_SQL, arrivals_fact
from landfall.sources import sinks, tables


# ---------------------------------------------------------------- profiles

def _commonest(kind: str) -> Column:
    """The value of ``kind`` with the most arrivals; the smallest on ties, NULLs ignored."""
    order = F.struct("arrivals", -F.col("value").cast("long"))
    return F.max_by("value", F.when((F.col("kind") == kind) & F.col("value").isNotNull(), order))


def city_visitors(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals, commonest month and commonest citizenship per ``city`` of ``ports`` (city, port_code).

    One pass over the fact: it is counted per port, month and citizenship, and only those
    counts are added up by month and by citizenship.
    """
    counts = (fact.groupBy("port_code", "Month", "country_of_citizenship").agg(F.count(F.lit(1)).alias("n"))
              .join(broadcast_if_small(ports), "port_code"))
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value"))
                       for kind, column in (("month", "Month"), ("citizenship", "country_of_citizenship"))])
    by_value = counts.select("city", "n", F.inline(values)).groupBy("city", "kind", "value").agg(F.sum("n").alias("arrivals"))
    return by_value.groupBy("city").agg(
        F.sum(F.when(F.col("kind") == "month", F.col("arrivals"))).alias("arrivals"),
        _commonest("month").alias("busiest_month"), _commonest("citizenship").alias("top_citizenship"))


def city_profiles(fact: DataFrame, ports: DataFrame, countries: DataFrame, airports: DataFrame,
                  demographics: DataFrame, temperatures: DataFrame) -> DataFrame:
    """One row per city and state of the port list, with its visitors, airports, population and climate.

    A missing city or state is a value of its own. Cities without arrivals have 0 of them.
    """
    # Structs with equal NULL fields are equal, so cities without a name or state join as well.
    listed = port_dimension(ports).distinct().select(F.struct("Port_City", "State_Code").alias("city"), "Port_Code")
    near = port_airports(ports, airports).groupBy("Port_Code").agg(F.count(F.lit(1)).alias("airports"))
    people = demographics_dimension(ports, demographics).groupBy("Port_Code").agg(
        F.max("Total_Population").alias("population"), F.max("Foreign_born").alias("foreign_born"))
    cities = (listed.join(near, "Port_Code", "left").join(people, "Port_Code", "left").groupBy("city").agg(
        F.count_distinct("Port_Code").alias("ports"), F.coalesce(F.sum("airports"), F.lit(0)).alias("airports"),
        F.max("population").alias("population"), F.max("foreign_born").alias("foreign_born")))
    visitors = city_visitors(fact, listed)
    names = countries.select("Code", F.col("Country").alias("top_country"))
    normals = city_month_normals(temperatures).withColumnRenamed("Month", "busiest_month")
    return (cities.join(visitors, "city", "left").join(broadcast_if_small(names), F.col("top_citizenship") == F.col("Code"), "left")
            .withColumn("_city", F.upper("city.Port_City")).join(normals, ["_city", "busiest_month"], "left")
            .select("city.*", "ports", "airports", "population", "foreign_born",
                    F.coalesce("arrivals", F.lit(0)).alias("arrivals"), "busiest_month", "top_citizenship",
                    "top_country", "normal_temperature"))


def city_visitor_profile(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the city profiles, replacing the previous version, and reads them back."""
    from landfall.session import scratch_path
    path = output or scratch_path(spark, "city_profiles")
    profiles = city_profiles(arrivals_fact(spark, root), tables.port_codes(spark, root), tables.country_codes(spark, root),
                             tables.airport_codes(spark, root), tables.city_demographics(spark, root),
                             tables.city_temperatures(spark, root))
    sinks.overwrite(profiles, path)
    return sinks.read_table(spark, path, profiles.schema)


# ---------------------------------------------------------------- spellings

def nearest_names(ports: DataFrame, demographics: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Names with the fewest edits from each US port's city, per source that lacks the city's own name.

    The demographics offer the cities of the port's state; the temperatures, which have no state,
    offer every US city with recent readings. Each distinct name is compared with the port list
    once, and a port's rows are cut to the nearest names before they are shuffled.
    """
    wanted = broadcast_if_small(us_ports(ports).where("City IS NOT NULL").select(
        F.col("Code").alias("Port_Code"), F.col("City").alias("Port_City"), F.trim("State").alias("state")).distinct())
    in_state = demographics.select(F.upper("State_Code").alias("state"), F.upper("City").alias("suggestion")).distinct()
    anywhere = (temperatures.where((F.col("dt") > F.lit(RECENT_AFTER)) & (F.col("Country") == US_COUNTRY_NAME))
                .select(F.upper("City").alias("suggestion")).distinct())
    columns = ["Port_Code", "Port_City", "source", "suggestion"]
    offers = (in_state.join(wanted, "state").withColumn("source", F.lit("demographics")).select(columns)
              .unionByName(anywhere.crossJoin(wanted).withColumn("source", F.lit("temperatures")).select(columns)))
    likeness = -F.levenshtein(F.upper("Port_City"), F.col("suggestion"))
    nearest = top_k_dense(offers.where("suggestion IS NOT NULL").withColumn("likeness", likeness),
                          ["Port_Code", "source"], "likeness", 1)
    return nearest.where("likeness < 0").select(*columns, (-F.col("likeness")).alias("distance"))


def port_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Likeliest spellings of port cities that match no demographics or temperature city."""
    return nearest_names(tables.port_codes(spark, root), tables.city_demographics(spark, root),
                         tables.city_temperatures(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CITY_VISITOR_PROFILE_SQL = f"""
WITH f AS ({LOAD_ARRIVALS_FACT_SQL}), air AS ({BUILD_AIRPORT_DIMENSION_SQL}), demo AS ({BUILD_DEMOGRAPHICS_DIMENSION_SQL}),
climate AS ({ARRIVALS_VS_CLIMATE_SQL}),
cities AS (SELECT City, State, list(DISTINCT Code) AS codes FROM port_codes GROUP BY ALL),
p AS (
  SELECT *, (SELECT count(*) FROM f WHERE list_contains(codes, f.port_code)) AS arrivals,
    (SELECT "Month" FROM f WHERE list_contains(codes, f.port_code) AND "Month" IS NOT NULL
     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS busiest_month,
    (SELECT country_of_citizenship FROM f WHERE list_contains(codes, f.port_code) AND country_of_citizenship IS NOT NULL
     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_citizenship
  FROM cities)
SELECT City AS Port_City, State AS State_Code, len(codes) AS ports,
  (SELECT count(*) FROM air WHERE list_contains(codes, air.Port_Code)) AS airports,
  (SELECT max(Total_Population) FROM demo WHERE list_contains(codes, demo.Port_Code)) AS population,
  (SELECT max(Foreign_born) FROM demo WHERE list_contains(codes, demo.Port_Code)) AS foreign_born,
  arrivals, busiest_month, top_citizenship,
  (SELECT max(Country) FROM country_codes WHERE Code = top_citizenship) AS top_country,
  (SELECT max(normal_temperature) FROM climate WHERE list_contains(codes, climate.port_code)
     AND climate."Month" = busiest_month) AS normal_temperature
FROM p
"""

PORT_NAME_SUGGESTIONS_SQL = f"""
WITH p AS (SELECT Code, City, trim(State, ' ') AS st FROM port_codes
           WHERE City IS NOT NULL AND trim(State, ' ') IN {US_STATE_CODES}),
o AS (SELECT DISTINCT Code, p.City, 'demographics' AS source, upper(d.City) AS name
      FROM p JOIN city_demographics d ON upper(d.State_Code) = st
      UNION SELECT Code, p.City, 'temperatures', upper(t.City) FROM p, (SELECT DISTINCT City FROM city_temperatures
      WHERE Country = 'United States' AND dt > DATE '1999-12-31') t)
SELECT Code AS Port_Code, City AS Port_City, source, name AS suggestion, CAST(levenshtein(upper(City), name) AS INTEGER) AS distance
FROM o WHERE NOT EXISTS (SELECT 1 FROM o same WHERE same.Code = o.Code AND same.source = o.source AND same.name = upper(o.City))
QUALIFY rank() OVER (PARTITION BY Code, source ORDER BY levenshtein(upper(City), name)) = 1
"""
