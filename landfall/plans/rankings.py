"""Busiest cities, ports, citizenships and flights.

Counts are taken on the fact with partial (map-side) aggregation, so a hot
port costs one hash-table entry per task rather than a skewed shuffle. Port
and country names come from broadcast code lists, joined before the partial
aggregate. Rankings run on the aggregated rows, whose groups are bounded by
the number of cities, ports or countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.calendar import week_start
from landfall.operators.lookup import broadcast_if_small
from landfall.operators.ranking import global_top_k_dense, top_k_dense
from landfall.plans.fact import LOAD_ARRIVALS_FACT_SQL, arrivals_fact
from landfall.sources import tables


def _port_cities(ports: DataFrame) -> DataFrame:
    return ports.select(F.col("Code").alias("port_code"),
                        F.col("City").alias("Port_City"),
                        F.col("State").alias("State_Code"))


def rank_cities(fact: DataFrame, ports: DataFrame, period_cols: list[str], k: int) -> DataFrame:
    """Dense top-k arrival cities per period; a city is (City, State) over all its codes."""
    joined = fact.join(broadcast_if_small(_port_cities(ports)), "port_code")
    counts = (joined.groupBy(*period_cols, "Port_City", "State_Code")
                    .agg(F.count(F.lit(1)).alias("arrivals")))
    return top_k_dense(counts, period_cols, "arrivals", k).select(
        *period_cols, "Port_City", "State_Code", "arrivals", "rank")


def top_cities_by_month(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Busiest arrival cities per year and month, ties kept."""
    fact = arrivals_fact(spark, root).select("Year", "Month", "port_code")
    return rank_cities(fact, tables.port_codes(spark, root), ["Year", "Month"], k)


def top_cities_by_week(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Busiest arrival cities per Monday-started week, ties kept."""
    fact = (arrivals_fact(spark, root)
            .where(F.col("arrival_date").isNotNull())
            .select(week_start(F.col("arrival_date")).alias("week_start"), "port_code"))
    return rank_cities(fact, tables.port_codes(spark, root), ["week_start"], k)


def top_citizenships_by_port(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Commonest citizenships per port and month, ties kept, with country names."""
    fact = arrivals_fact(spark, root)
    counts = (fact.groupBy("port_code", "Year", "Month", "country_of_citizenship")
                  .agg(F.count(F.lit(1)).alias("arrivals")))
    top = top_k_dense(counts, ["port_code", "Year", "Month"], "arrivals", k)
    names = tables.country_codes(spark, root).select(
        F.col("Code").cast("int").alias("country_of_citizenship"), "Country")
    return (top.join(broadcast_if_small(names), "country_of_citizenship", "left")
               .select("port_code", "Year", "Month", "country_of_citizenship", "Country",
                       "arrivals", "rank"))


def top_ports_by_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Port codes ranked by arrivals within each year and month, with their share."""
    fact = arrivals_fact(spark, root).select("Year", "Month", "port_code")
    counts = fact.groupBy("Year", "Month", "port_code").agg(F.count(F.lit(1)).alias("arrivals"))
    month_total = F.sum("arrivals").over(Window.partitionBy("Year", "Month"))
    with_share = counts.withColumn("share", F.col("arrivals") / month_total)
    return top_k_dense(with_share, ["Year", "Month"], "arrivals", k).select(
        "Year", "Month", "port_code", "arrivals", "share", "rank")


def busiest_flights(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Flights (airline, number, date) with the most arrivals on one day, dense top-k."""
    fact = arrivals_fact(spark, root)
    flights = (fact.where(F.col("arrival_airline").isNotNull()
                          & F.col("arrival_flightnumber").isNotNull()
                          & F.col("arrival_date").isNotNull())
                   .groupBy("arrival_airline", "arrival_flightnumber", "arrival_date")
                   .agg(F.count(F.lit(1)).alias("arrivals")))
    return global_top_k_dense(flights, "arrivals", k).select(
        "arrival_airline", "arrival_flightnumber", "arrival_date", "arrivals", "rank")


TOP_CITIES_BY_MONTH_SQL = f"""
WITH fact AS ({LOAD_ARRIVALS_FACT_SQL}),
c AS (
  SELECT f."Year", f."Month", p.City AS Port_City, p.State AS State_Code, count(*) AS arrivals
  FROM fact f JOIN port_codes p ON f.port_code = p.Code
  GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY "Year", "Month" ORDER BY arrivals DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

TOP_CITIES_BY_WEEK_SQL = f"""
WITH fact AS ({LOAD_ARRIVALS_FACT_SQL}),
c AS (
  SELECT CAST(date_trunc('week', f.arrival_date) AS DATE) AS week_start,
         p.City AS Port_City, p.State AS State_Code, count(*) AS arrivals
  FROM fact f JOIN port_codes p ON f.port_code = p.Code
  WHERE f.arrival_date IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY week_start ORDER BY arrivals DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

TOP_CITIZENSHIPS_BY_PORT_SQL = f"""
WITH fact AS ({LOAD_ARRIVALS_FACT_SQL}),
c AS (
  SELECT port_code, "Year", "Month", country_of_citizenship, count(*) AS arrivals
  FROM fact GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY port_code, "Year", "Month" ORDER BY arrivals DESC) AS INTEGER) AS rank FROM c)
SELECT r.port_code, r."Year", r."Month", r.country_of_citizenship, cc.Country, r.arrivals, r.rank
FROM r LEFT JOIN country_codes cc ON r.country_of_citizenship = cc.Code
WHERE r.rank <= 3
"""

TOP_PORTS_BY_MONTH_SQL = f"""
WITH fact AS ({LOAD_ARRIVALS_FACT_SQL}),
c AS (SELECT "Year", "Month", port_code, count(*) AS arrivals FROM fact GROUP BY ALL),
r AS (SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY "Year", "Month") AS share,
             CAST(dense_rank() OVER (PARTITION BY "Year", "Month" ORDER BY arrivals DESC) AS INTEGER) AS rank
      FROM c)
SELECT "Year", "Month", port_code, arrivals, share, rank FROM r WHERE rank <= 10
"""

BUSIEST_FLIGHTS_SQL = f"""
WITH fact AS ({LOAD_ARRIVALS_FACT_SQL}),
c AS (
  SELECT arrival_airline, arrival_flightnumber, arrival_date, count(*) AS arrivals
  FROM fact
  WHERE arrival_airline IS NOT NULL AND arrival_flightnumber IS NOT NULL AND arrival_date IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY arrivals DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""
