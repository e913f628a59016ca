"""The whole star schema, built from the seven raw inputs under one output root.

Ports load first because three dimensions join to them. Every input, a Parquet table or a
delimited text file, is read with its declared schema and its rows are counted. Reruns are idempotent: the
fact replaces the months present in the input, the time table gains only
dates it lacks, and every other table is replaced whole.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans import dimensions, fact as fact_plan
from landfall.plans.quality import input_row_counts
from landfall.plans.storage import store_fact
from landfall.session import scratch_path
from landfall.sources import csv, sinks, tables

STAR_TABLES = ("immigrations_table", "time_table", "ports_table", "Country_table",
               "Demographics_table", "airports_table", "city_temperatures")


def extend_time_table(spark: SparkSession, dates: DataFrame, path: str) -> None:
    """Appends calendar rows for dates not yet stored, partitioned by year and month.

    The stored dates are listed when the job is planned, so the rows being
    appended are never read back by the same job.
    """
    if sinks.table_exists(spark, path):
        stored = spark.read.parquet(path).select("sas_date")
        dates = dates.join(stored, "sas_date", "left_anti")
    # New dates are bounded by the calendar (at most 31 per month), so one
    # task per month writes them without an adaptive sizing shuffle.
    (dates.repartition("year", "month").write.mode("append")
     .partitionBy("year", "month").parquet(path))


def run_concurrently(tasks: list[Callable[[], None]]) -> None:
    """Runs independent Spark jobs from separate threads; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        for done in [pool.submit(t) for t in tasks]:
            done.result()


def star_tables(inputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven tables over the raw ``inputs``, by table name; writes nothing."""
    ports = inputs["port_codes"]
    return {
        "immigrations_table": fact_plan.decode_arrivals(inputs["arrivals"]),
        "time_table": fact_plan.time_dimension(inputs["arrivals"]),
        "ports_table": dimensions.port_dimension(ports),
        "Country_table": dimensions.country_dimension(inputs["country_codes"], inputs["country_temperatures"]),
        "Demographics_table": dimensions.demographics_dimension(ports, inputs["city_demographics"]),
        "airports_table": dimensions.airport_dimension(ports, inputs["airport_codes"]),
        "city_temperatures": dimensions.city_temperature_dimension(ports, inputs["city_temperatures"]),
    }


def write_star(spark: SparkSession, inputs: dict[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Writes all seven tables under ``output`` and reads them back.

    The port list is published first; the other tables depend only
    on it and on their own inputs, so they are built as concurrent jobs.
    """
    out = output.rstrip("/")
    sinks.overwrite(dimensions.port_dimension(inputs["port_codes"]), f"{out}/ports_table")
    ports = sinks.read_table(spark, f"{out}/ports_table", tables.PORT_CODES_AS_DIMENSION)
    built = star_tables(inputs | {"port_codes": ports.toDF(*tables.PORT_CODES.fieldNames())})

    def fact_and_time() -> None:
        store_fact(built["immigrations_table"], f"{out}/immigrations_table")
        extend_time_table(spark, built["time_table"], f"{out}/time_table")

    def replace(name: str) -> Callable[[], None]:
        return lambda: sinks.overwrite(built[name], f"{out}/{name}")

    run_concurrently([
        fact_and_time,
        lambda: sinks.overwrite_partitioned(built["airports_table"], f"{out}/airports_table", ["State_Code"]),
        *map(replace, ("Country_table", "Demographics_table", "city_temperatures")),
    ])
    return {name: sinks.read_table(spark, f"{out}/{name}", built[name].schema) for name in STAR_TABLES}


def build_star_schema(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Builds the star schema and reports the rows each table holds afterwards.

    The row counts of the inputs are stored beside the tables, under ``_audit/input_rows``.
    """
    out = output or scratch_path(spark, "star")
    sinks.overwrite(input_row_counts(spark, root), f"{out}/_audit/input_rows")
    star = write_star(spark, {name: tables.read_input(spark, root, name) for name in tables.INPUT_NAMES}, out)
    return reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, table in star.items()])


def missing_values(named: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rows, missing): per column of each table, its rows and those where it is NULL."""
    def of(name: str, table: DataFrame) -> DataFrame:
        counts = table.agg(F.count(F.lit(1)).alias("rows"),
                           F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("missing"))
                                     for c in table.columns]).alias("columns"))
        return counts.select(F.lit(name).alias("table_name"), "rows", F.inline("columns")).select(
            "table_name", "column_name", "rows", "missing")
    return reduce(DataFrame.unionByName, [of(*item) for item in named.items()])


def build_star_from_csv(spark: SparkSession, arrivals: DataFrame, files: dict[str, str], output: str,
                        separators: dict[str, str]) -> DataFrame:
    """Builds the star schema from ``arrivals`` and a delimited text file for each other input.

    ``files`` maps an input's name to its location, ``separators`` to its separator. Returns the
    missing values of every column written. What each file held is stored under
    ``_audit/input_columns``: its rows, and per column the values that can't be read as the declared type,
    which load as NULL.
    """
    inputs, report = {"arrivals": arrivals}, []
    for name, path in files.items():
        # Text is parsed once, whole, however often the build then reads the table.
        parsed, seen = csv.read_text_table(spark, path, name, separators[name])
        staged = scratch_path(spark, f"text-{name}")
        sinks.overwrite(parsed, staged)
        inputs[name] = sinks.read_table(spark, staged, parsed.schema)
        report += [(name, column, seen.get["rows"], seen.get[column]) for column in parsed.columns]
    star = write_star(spark, inputs, output)
    sinks.overwrite(spark.createDataFrame(report, "source string, column_name string, rows bigint, unreadable bigint"),
                    f"{output.rstrip('/')}/_audit/input_columns")
    return missing_values(star)


BUILD_STAR_SCHEMA_SQL = f"""
WITH fact AS ({fact_plan.LOAD_ARRIVALS_FACT_SQL}),
t AS ({fact_plan.BUILD_TIME_DIMENSION_SQL}),
ct AS ({dimensions.BUILD_COUNTRY_DIMENSION_SQL}),
dm AS ({dimensions.BUILD_DEMOGRAPHICS_DIMENSION_SQL}),
ap AS ({dimensions.BUILD_AIRPORT_DIMENSION_SQL}),
cy AS ({dimensions.BUILD_CITY_TEMPERATURE_DIMENSION_SQL})
SELECT 'immigrations_table' AS table_name, count(*) AS rows FROM fact
UNION ALL SELECT 'time_table', count(*) FROM t
UNION ALL SELECT 'ports_table', count(*) FROM port_codes
UNION ALL SELECT 'Country_table', count(*) FROM ct
UNION ALL SELECT 'Demographics_table', count(*) FROM dm
UNION ALL SELECT 'airports_table', count(*) FROM ap
UNION ALL SELECT 'city_temperatures', count(*) FROM cy
"""
