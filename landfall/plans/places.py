"""Cities, ports and airports: demographics against arrivals, airport summaries,
nearest airports and groups of ports serving one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.lookup import broadcast_if_small
from landfall.functions.codes import US_STATE_CODES, is_us_state
from landfall.functions.geo import parse_double
from landfall.operators.components import connected_components
from landfall.operators.nearest import nearest_neighbours
from landfall.plans.dimensions import demographics_dimension, open_us_airports
from landfall.plans.fact import LOAD_ARRIVALS_FACT_SQL, arrivals_fact
from landfall.sources import tables

CITY = ["Port_City", "State_Code"]


# ---------------------------------------------------------------- demographics vs arrivals

def city_arrivals(fact: DataFrame, demographics_dim: DataFrame) -> DataFrame:
    """Per demographic city: foreign-born, population and arrivals at its ports.

    Race rows are collapsed to one row per city before joining, and arrivals
    are counted per port with partial aggregation first, so neither side's
    grain inflates the other.
    """
    cities = demographics_dim.groupBy(*CITY).agg(F.max("Foreign_born").alias("foreign_born"),
                                                 F.max("Total_Population").alias("population"))
    city_ports = demographics_dim.select(F.col("Port_Code").alias("port_code"), *CITY).distinct()
    per_port = (fact.join(broadcast_if_small(city_ports.select("port_code").distinct()),
                          "port_code", "left_semi")
                .groupBy("port_code").agg(F.count(F.lit(1)).alias("arrivals")))
    per_city = (city_ports.join(per_port, "port_code", "left")
                .groupBy(*CITY).agg(F.coalesce(F.sum("arrivals"), F.lit(0)).cast("bigint")
                                    .alias("arrivals")))
    return cities.join(per_city, CITY, "left").withColumn(
        "arrivals", F.coalesce("arrivals", F.lit(0)).cast("bigint"))


def _demographic_city_arrivals(spark: SparkSession, root: str) -> DataFrame:
    dim = demographics_dimension(tables.port_codes(spark, root), tables.city_demographics(spark, root))
    return city_arrivals(arrivals_fact(spark, root).select("port_code"), dim)


def correlate_foreign_born(cities: DataFrame) -> DataFrame:
    """Cities used and the sample Pearson correlation of foreign-born and arrivals.

    NULL with fewer than two cities or a constant variable (no division by zero).
    """
    c = cities.where(F.col("foreign_born").isNotNull())
    fb, arr = F.col("foreign_born").cast("double"), F.col("arrivals").cast("double")
    corr = F.try_divide(F.covar_samp(fb, arr), F.stddev_samp(fb) * F.stddev_samp(arr))
    return c.agg(F.count(F.lit(1)).alias("cities"), corr.alias("correlation"))


def foreign_born_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Sample Pearson correlation across cities of foreign-born residents and arrivals."""
    return correlate_foreign_born(_demographic_city_arrivals(spark, root))


def arrivals_per_capita_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals at each demographic city's ports per 1,000 residents."""
    c = _demographic_city_arrivals(spark, root)
    per = F.when(F.col("population") != 0, F.col("arrivals") * 1000.0 / F.col("population"))
    return c.select(*CITY, "arrivals", "population", per.alias("per_1000"))


# ---------------------------------------------------------------- airports

def airport_elevation_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Open US airports per state with elevation range and mean."""
    a = open_us_airports(tables.airport_codes(spark, root)).where(
        F.col("iso_region").startswith("US-"))
    e = F.col("elevation_ft")
    return (a.groupBy(F.substring("iso_region", 4, 1 << 20).alias("state"))
            .agg(F.count(F.lit(1)).alias("airports"), F.count_if(e.isNull()).alias("no_elevation"),
                 F.min(e).alias("min_ft"), F.max(e).alias("max_ft"), F.avg(e).alias("mean_ft")))


def airport_port_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each US port, the open US airports matching it and all airports sharing its code."""
    ports = tables.port_codes(spark, root).where(is_us_state(F.col("State")))
    airports = tables.airport_codes(spark, root)
    iata = airports.where(F.col("iata_code").isNotNull())
    matched = (open_us_airports(iata)
               .groupBy(F.col("iata_code").alias("Code"), F.col("iso_region"))
               .agg(F.count(F.lit(1)).alias("m")))
    any_code = iata.groupBy(F.col("iata_code").alias("Code")).agg(F.count(F.lit(1)).alias("i"))
    region = F.concat(F.lit("US-"), F.trim("State"))
    return (ports.withColumn("iso_region", region)
            .join(matched, ["Code", "iso_region"], "left").join(any_code, "Code", "left")
            .select(F.col("Code").alias("Port_Code"), F.col("City").alias("Port_City"),
                    F.col("State").alias("State_Code"),
                    F.coalesce("m", F.lit(0)).cast("bigint").alias("matched_airports"),
                    F.coalesce("i", F.lit(0)).cast("bigint").alias("iata_only")))


def city_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Port city names (upper case) found under more than one state or country."""
    p = tables.port_codes(spark, root).where(F.col("City").isNotNull())
    state = F.trim("State")
    return (p.groupBy(F.upper("City").alias("city_name"))
            .agg((F.count_distinct(state) + F.max(F.when(state.isNull(), 1).otherwise(0)))
                 .cast("bigint").alias("states"),
                 F.count(F.lit(1)).alias("ports"))
            .where(F.col("states") > 1))


def duplicate_iata_codes(spark: SparkSession, root: str) -> DataFrame:
    """IATA codes carried by two or more airport records."""
    a = tables.airport_codes(spark, root).where(F.col("iata_code").isNotNull())
    open_us = (F.col("iso_country") == "US") & (F.col("type") != "closed")
    return (a.groupBy("iata_code")
            .agg(F.count(F.lit(1)).alias("airports"),
                 F.count_if(F.coalesce(open_us, F.lit(False))).alias("open_us_airports"),
                 F.count_distinct("iso_region").alias("regions"))
            .where(F.col("airports") >= 2))


def located_airports(airports: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """US airports of the given types with valid numeric coordinates."""
    coords = F.col("coordinates")
    lon = parse_double(F.substring_index(coords, ",", 1))
    lat = parse_double(F.when(F.instr(coords, ",") > 0,
                              F.expr("substring(coordinates, instr(coordinates, ',') + 1)")))
    return (airports.where((F.col("iso_country") == "US") & F.col("type").isin(*kinds))
            .select("ident", lat.alias("lat"), lon.alias("lon"))
            .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)))


def nearest_airport_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each medium or large US airport's nearest other such airport, haversine km."""
    pts = located_airports(tables.airport_codes(spark, root), ("medium_airport", "large_airport"))
    return nearest_neighbours(pts, "ident", "lat", "lon").select(
        F.col("id").alias("ident"), F.col("nearest_id").alias("nearest_ident"), "distance_km")


def port_metro_edges(ports: DataFrame, airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (US ports with a city) and links between ports serving one place.

    Ports with one upper-cased city and trimmed state link to the smallest
    code of that place, a star rather than all pairs. An airport carrying one
    port's code in another port's region and city links the first port to
    that place's smallest code.
    """
    nodes = (ports.where(F.col("City").isNotNull() & is_us_state(F.col("State")))
             .select(F.col("Code").alias("id"), F.upper("City").alias("city"),
                     F.trim("State").alias("state")))
    place = nodes.groupBy("city", "state").agg(F.min("id").alias("rep"))
    same_place = nodes.join(place, ["city", "state"]).select(F.col("id").alias("src"),
                                                             F.col("rep").alias("dst"))
    via_airport = (airports.where(F.col("iata_code").isNotNull())
                   .select(F.col("iata_code").alias("src"),
                           F.upper("municipality").alias("city"),
                           F.col("iso_region"))
                   .join(nodes.select(F.col("id").alias("src")), "src", "left_semi")
                   .join(place.withColumn("iso_region", F.concat(F.lit("US-"), F.col("state"))),
                         ["city", "iso_region"])
                   .select("src", F.col("rep").alias("dst")))
    return nodes.select("id"), same_place.unionByName(via_airport)


def port_metro_groups(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of US ports serving the same place; group_id is the smallest code."""
    nodes, edges = port_metro_edges(tables.port_codes(spark, root), tables.airport_codes(spark, root))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("Port_Code"),
                                                F.col("component").alias("group_id"), "group_size")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_US = "(" + ",".join(f"'{s}'" for s in US_STATE_CODES) + ")"

_DEMO_CITIES = f"""fact AS ({LOAD_ARRIVALS_FACT_SQL}),
dim AS (SELECT DISTINCT p.Code, p.City AS Port_City, p.State AS State_Code, d.*
        FROM port_codes p JOIN city_demographics d
        ON upper(p.City) = upper(d.City) AND upper(p.State) = upper(d.State_Code)),
cities AS (SELECT Port_City, State_Code, max(Foreign_born) AS fb, max(Total_Population) AS pop
           FROM dim GROUP BY ALL),
cp AS (SELECT DISTINCT Code, Port_City, State_Code FROM dim),
pa AS (SELECT port_code, count(*) AS n FROM fact GROUP BY port_code),
ca AS (SELECT cp.Port_City, cp.State_Code, coalesce(sum(pa.n), 0) AS arrivals
       FROM cp LEFT JOIN pa ON pa.port_code = cp.Code GROUP BY ALL),
j AS (SELECT c.*, coalesce(ca.arrivals, 0) AS arrivals FROM cities c
      LEFT JOIN ca ON c.Port_City IS NOT DISTINCT FROM ca.Port_City
                  AND c.State_Code IS NOT DISTINCT FROM ca.State_Code)"""

FOREIGN_BORN_CORRELATION_SQL = f"""WITH {_DEMO_CITIES}
SELECT count(*) AS cities,
       CASE WHEN stddev_samp(fb) > 0 AND stddev_samp(arrivals) > 0
            THEN covar_samp(fb, arrivals) / (stddev_samp(fb) * stddev_samp(arrivals)) END AS correlation
FROM j WHERE fb IS NOT NULL
"""

ARRIVALS_PER_CAPITA_BY_CITY_SQL = f"""WITH {_DEMO_CITIES}
SELECT Port_City, State_Code, CAST(arrivals AS BIGINT) AS arrivals, pop AS population,
       CASE WHEN pop <> 0 THEN arrivals * 1000.0 / pop END AS per_1000
FROM j
"""

AIRPORT_ELEVATION_BY_STATE_SQL = """
SELECT substr(iso_region, 4) AS state, count(*) AS airports,
       count(*) FILTER (WHERE elevation_ft IS NULL) AS no_elevation,
       min(elevation_ft) AS min_ft, max(elevation_ft) AS max_ft, avg(elevation_ft) AS mean_ft
FROM airport_codes
WHERE iso_country = 'US' AND type <> 'closed' AND starts_with(iso_region, 'US-')
GROUP BY 1
"""

AIRPORT_PORT_COVERAGE_SQL = f"""
SELECT p.Code AS Port_Code, p.City AS Port_City, p.State AS State_Code,
  (SELECT count(*) FROM airport_codes a WHERE a.iata_code = p.Code
     AND a.iso_region = 'US-' || trim(p.State, ' ') AND a.iso_country = 'US' AND a.type <> 'closed')
     AS matched_airports,
  (SELECT count(*) FROM airport_codes a WHERE a.iata_code = p.Code) AS iata_only
FROM port_codes p WHERE trim(p.State, ' ') IN {_US}
"""

CITY_NAME_COLLISIONS_SQL = """
SELECT upper(City) AS city_name,
       count(DISTINCT trim(State, ' ')) + max(CASE WHEN State IS NULL THEN 1 ELSE 0 END) AS states,
       count(*) AS ports
FROM port_codes WHERE City IS NOT NULL GROUP BY 1
HAVING count(DISTINCT trim(State, ' ')) + max(CASE WHEN State IS NULL THEN 1 ELSE 0 END) > 1
"""

DUPLICATE_IATA_CODES_SQL = """
SELECT iata_code, count(*) AS airports,
       count(*) FILTER (WHERE iso_country = 'US' AND type <> 'closed') AS open_us_airports,
       count(DISTINCT iso_region) AS regions
FROM airport_codes WHERE iata_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

NEAREST_AIRPORT_PAIRS_SQL = """
WITH a AS (
  SELECT ident,
         TRY_CAST(trim(split_part(coordinates, ',', 1), ' ') AS DOUBLE) AS lon,
         CASE WHEN strpos(coordinates, ',') > 0
              THEN TRY_CAST(trim(substr(coordinates, strpos(coordinates, ',') + 1), ' ') AS DOUBLE) END AS lat
  FROM airport_codes WHERE iso_country = 'US' AND type IN ('medium_airport', 'large_airport')),
v AS (SELECT * FROM a WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
d AS (SELECT x.ident, y.ident AS other,
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(y.lat - x.lat) / 2), 2)
          + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2)))) AS km
      FROM v x JOIN v y ON x.ident <> y.ident)
SELECT ident, arg_min(other, (km, other)) AS nearest_ident, min(km) AS distance_km FROM d GROUP BY ident
"""

PORT_METRO_GROUPS_SQL = f"""
WITH RECURSIVE n AS (SELECT Code, upper(City) AS c, trim(State, ' ') AS s FROM port_codes
                     WHERE City IS NOT NULL AND trim(State, ' ') IN {_US}),
e AS (SELECT a.Code AS x, b.Code AS y FROM n a JOIN n b ON a.c = b.c AND a.s = b.s
      UNION SELECT p1.Code, p2.Code FROM airport_codes ap JOIN n p1 ON ap.iata_code = p1.Code
      JOIN n p2 ON ap.iso_region = 'US-' || p2.s AND upper(ap.municipality) = p2.c),
u AS (SELECT x, y FROM e UNION SELECT y, x FROM e),
r(src, dst) AS (SELECT Code, Code FROM n UNION SELECT r.src, u.y FROM r JOIN u ON r.dst = u.x)
SELECT src AS Port_Code, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM r GROUP BY src
"""
