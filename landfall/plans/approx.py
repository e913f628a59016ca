"""Approximate and sampled answers over the fact, for exploration at scale.

Distinct visitors use HLL sketches built per citizenship and month and then
merged, so monthly sketches can be stored and combined later with the same
error bound. Quantiles use Spark's bounded-rank-error percentile. Heavy
flights are counted exactly with partial aggregation, which at this grain is
as cheap as a sketch and has no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import decode
from landfall.plans.fact import FACT_COLUMNS, arrivals_fact, decode_arrivals
from landfall.plans.reports import stays
from landfall.sources import tables

# log2 of HLL buckets; 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14
# Rank accuracy of approximate percentiles: error at most n / accuracy positions.
PERCENTILE_ACCURACY = 10_000
# Share of all arrivals that makes a flight heavy.
HEAVY_FLIGHT_SHARE = 0.005
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20160101


def visitor_sketches(raw: DataFrame) -> DataFrame:
    """One HLL sketch of admission numbers per citizenship, year and month."""
    return (raw.select(decode.to_int("i94cit").alias("country_of_citizenship"),
                       decode.to_int("i94yr").alias("Year"), decode.to_int("i94mon").alias("Month"),
                       decode.to_long("admnum").alias("admnum"))
            .groupBy("country_of_citizenship", "Year", "Month")
            .agg(F.hll_sketch_agg("admnum", HLL_LG_K).alias("sketch")))


def merge_visitor_sketches(sketches: DataFrame) -> DataFrame:
    """Distinct-visitor estimate per citizenship from merged monthly sketches."""
    return (sketches.groupBy("country_of_citizenship")
            .agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("country_of_citizenship",
                    F.hll_sketch_estimate("sketch").cast("double").alias("visitors_estimate")))


def approx_distinct_visitors_by_citizenship(spark: SparkSession, root: str) -> DataFrame:
    return merge_visitor_sketches(visitor_sketches(tables.arrivals(spark, root)))


def approx_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Trips and approximate median, 90th and 99th percentile stay per visa type."""
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (stays(arrivals_fact(spark, root)).groupBy("visa_type")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("visa_type", "trips", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days"),
                    F.col("q")[2].cast("int").alias("p99_days")))


def heavy_flights(fact: DataFrame, share: float = HEAVY_FLIGHT_SHARE) -> DataFrame:
    """Flights (airline, number) carrying at least ``share`` of all flown arrivals."""
    flown = (fact.where(F.col("arrival_airline").isNotNull() & F.col("arrival_flightnumber").isNotNull())
             .select("arrival_airline", "arrival_flightnumber"))
    counts = (flown.groupBy("arrival_airline", "arrival_flightnumber")
              .agg(F.count(F.lit(1)).alias("arrivals_estimate")))
    total = counts.agg(F.sum("arrivals_estimate").alias("n")).withColumn("_k", F.lit(1))  # one row
    return (counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .where(F.col("arrivals_estimate") >= F.lit(share) * F.col("n"))
            .select("arrival_airline", "arrival_flightnumber", "arrivals_estimate"))


def approx_top_flights(spark: SparkSession, root: str, share: float = HEAVY_FLIGHT_SHARE) -> DataFrame:
    return heavy_flights(arrivals_fact(spark, root), share)


def stratified_arrival_sample(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                              seed: int = SAMPLE_SEED) -> DataFrame:
    """Each fact row kept independently with probability ``fraction``; fixed seed.

    One rate for all rows keeps every (Year, Month) stratum at that rate, with no
    per-stratum bookkeeping and no shuffle. A row is drawn by a hash of its place in its
    file, so the sample does not depend on how files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    drawn = tables.arrivals(spark, root).where(F.pmod(place, F.lit(1 << 30)) < fraction * (1 << 30))
    return decode_arrivals(drawn).select(*FACT_COLUMNS)


# The heavy-flight job counts exactly, so its result can be stated in SQL (DuckDB).
APPROX_TOP_FLIGHTS_SQL = """
WITH f AS (SELECT airline AS arrival_airline, fltno AS arrival_flightnumber FROM arrivals
           WHERE airline IS NOT NULL AND fltno IS NOT NULL),
c AS (SELECT arrival_airline, arrival_flightnumber, count(*) AS arrivals_estimate FROM f GROUP BY ALL)
SELECT * FROM c WHERE arrivals_estimate >= 0.005 * (SELECT count(*) FROM f)
"""
