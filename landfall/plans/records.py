"""Arrival records over time: current versions, version history, and who is in the country.

A record is (Year, Month, immigration_id). Later landing files may restate it; its rows are
ordered by landed_at and then landing_file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import decode
from landfall.operators.versions import latest_version, version_spans
from landfall.plans.fact import ARRIVALS_FACT_WITH_SOURCE_SQL, FACT_COLUMNS, FACT_COLUMNS_SELECT, arrivals_fact
from landfall.sources import tables

RECORD_KEY = ("Year", "Month", "immigration_id")
LANDING_ORDER = ("landed_at", "landing_file")
SPAN_COLUMNS = ("version", "valid_from", "valid_to")


def record_history(rows: DataFrame) -> DataFrame:
    """Versions and their spans (see ``version_spans``) of the records in decoded ``rows`` that have an id."""
    known = rows.where(F.col("immigration_id").isNotNull()).select(*FACT_COLUMNS, *LANDING_ORDER)
    return version_spans(known, RECORD_KEY, LANDING_ORDER)


def arrival_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each arrival record, with the time span in which it was the current one."""
    return record_history(arrivals_fact(spark, root, *LANDING_ORDER)).select(*FACT_COLUMNS, *SPAN_COLUMNS)


def present_by_day(stays: DataFrame) -> DataFrame:
    """Visitors present per state of stay and day with an arrival there.

    ``stays`` has state_of_stay, arrival_date and departure_date. Stays without an arrival date
    or with a departure before it are left out. ``present`` counts stays from arrival to
    departure, both included; ``unknown_departure`` those begun by that day whose end isn't known.

    Stays are never expanded into days: each adds one on its first day and takes it away after
    its last. These changes are summed per state and day, and running totals go over the sums.
    """
    known = F.col("departure_date").isNotNull()
    began = F.struct(F.col("arrival_date").alias("day"), F.lit(1).alias("arrivals"), known.cast("int").alias("present"),
                     (~known).cast("int").alias("unknown"))
    ended = F.struct(F.date_add("departure_date", 1).alias("day"), F.lit(0).alias("arrivals"), F.lit(-1).alias("present"),
                     F.lit(0).alias("unknown"))
    daily = (stays.where(F.col("arrival_date").isNotNull() & (~known | (F.col("departure_date") >= F.col("arrival_date"))))
             .select("state_of_stay", F.explode(F.when(known, F.array(began, ended)).otherwise(F.array(began))).alias("c"))
             .groupBy("state_of_stay", F.col("c.day").alias("day"))
             .agg(*[F.sum(f"c.{c}").alias(c) for c in ("arrivals", "present", "unknown")]))
    so_far = Window.partitionBy("state_of_stay").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumns({c: F.sum(c).over(so_far) for c in ("present", "unknown")}).where("arrivals > 0")
            .select("state_of_stay", "day", "present", F.col("unknown").alias("unknown_departure")))


def visitors_present_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Visitors in the country per declared state of stay and day, by the records' current versions."""
    rows = arrivals_fact(spark, root, *LANDING_ORDER, "i94addr").where(F.col("immigration_id").isNotNull())
    current = latest_version(rows.select(*RECORD_KEY, *LANDING_ORDER, F.col("i94addr").alias("state_of_stay"),
                                         "arrival_date", "departure_date"), RECORD_KEY, LANDING_ORDER)
    return present_by_day(current)


def staying_share(stays: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per visa_type of the share of visitors still there after each number of days.

    ``stays`` has visa_type, days and finished. Unfinished stays count as at risk up to the last
    day they are known for. Windows run over one row per visa type and length.
    """
    lengths = stays.groupBy("visa_type", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("finished").alias("departures"))
    longer = Window.partitionBy("visa_type").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("visa_type").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (lengths.withColumn("at_risk", F.sum("n").over(longer)).where("departures > 0")
            .select("visa_type", "days", "at_risk", "departures",
                    F.product(1 - F.col("departures") / F.col("at_risk")).over(shorter).alias("share_staying")))


def stay_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of visitors still in the country by days since arrival, per visa type.

    Stays are those of the records' current versions. One without a departure is known to last
    until the day on which its version landed. Negative lengths are left out.
    """
    rows = arrivals_fact(spark, root, *LANDING_ORDER).where(F.col("immigration_id").isNotNull())
    current = latest_version(rows.select(*RECORD_KEY, *LANDING_ORDER, "visa_type", "arrival_date", "departure_date"),
                             RECORD_KEY, LANDING_ORDER)
    until = F.coalesce("departure_date", decode.utc_date("landed_at"))
    return staying_share(current.select("visa_type", F.datediff(until, "arrival_date").alias("days"),
                                        F.col("departure_date").isNotNull().alias("finished")).where("days >= 0"))


def port_pair_revisits(spark: SparkSession, root: str) -> DataFrame:
    """Per port: how often visitors who arrived there arrive next through another port.

    All rows of a visitor and date are one arrival, at the smallest of their ports. So a visitor's
    window has at most a row per day.
    """
    arrivals = (tables.arrivals(spark, root)
                .select(decode.to_long("admnum").alias("visitor"), "i94port", decode.sas_date("arrdate").alias("day"))
                .where("visitor IS NOT NULL AND i94port IS NOT NULL AND day IS NOT NULL")
                .groupBy("visitor", "day").agg(F.min("i94port").alias("port")))
    before = F.lag("port").over(Window.partitionBy("visitor").orderBy("day"))
    return (arrivals.withColumn("first_port", before).where(F.col("first_port").isNotNull()).groupBy("first_port")
            .agg(F.count(F.lit(1)).alias("revisits"), F.count_if(F.col("port") != F.col("first_port")).alias("other_port_revisits"))
            .withColumn("share_other", F.col("other_port_revisits") / F.col("revisits")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STATE = ", ".join(c for c in FACT_COLUMNS if c not in RECORD_KEY)

ARRIVAL_VERSION_HISTORY_SQL = f"""
WITH fact AS (SELECT DISTINCT * FROM ({ARRIVALS_FACT_WITH_SOURCE_SQL}) WHERE immigration_id IS NOT NULL),
ordered AS (SELECT *, row({_STATE}) AS state,
                   row_number() OVER w AS place, lag(row({_STATE})) OVER w AS before
            FROM fact WINDOW w AS (PARTITION BY "Year", "Month", immigration_id ORDER BY landed_at, landing_file, {_STATE})),
starts AS (SELECT * FROM ordered WHERE place = 1 OR state IS DISTINCT FROM before)
SELECT {", ".join(f'"{c}"' for c in FACT_COLUMNS)}, CAST(row_number() OVER v AS INTEGER) AS version,
       landed_at AS valid_from, lead(landed_at) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY "Year", "Month", immigration_id ORDER BY place)
"""

# The current version of each record with an id, and its declared state of stay.
CURRENT_STAYS_SQL = f"""
SELECT * FROM ({FACT_COLUMNS_SELECT}, i94addr AS state_of_stay, landing_file, landed_at FROM arrivals)
WHERE immigration_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "Year", "Month", immigration_id
                           ORDER BY landed_at DESC, landing_file DESC, state_of_stay DESC NULLS LAST,
                                    arrival_date DESC NULLS LAST, departure_date DESC NULLS LAST) = 1
"""

VISITORS_PRESENT_BY_DAY_SQL = f"""
WITH stays AS (SELECT * FROM ({CURRENT_STAYS_SQL})
               WHERE arrival_date IS NOT NULL AND (departure_date IS NULL OR departure_date >= arrival_date)),
days AS (SELECT DISTINCT state_of_stay, arrival_date AS day FROM stays),
spans AS (SELECT state_of_stay, arrival_date, departure_date, count(*) AS n FROM stays GROUP BY ALL)
SELECT d.state_of_stay, d.day,
       CAST(coalesce(sum(n) FILTER (WHERE s.departure_date >= d.day), 0) AS BIGINT) AS present,
       CAST(coalesce(sum(n) FILTER (WHERE s.departure_date IS NULL), 0) AS BIGINT) AS unknown_departure
FROM days d JOIN spans s ON s.state_of_stay IS NOT DISTINCT FROM d.state_of_stay AND s.arrival_date <= d.day
GROUP BY ALL
"""

STAY_SURVIVAL_CURVE_SQL = f"""
WITH stays AS (SELECT visa_type, coalesce(departure_date, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) - arrival_date AS days,
                      departure_date IS NOT NULL AS finished FROM ({CURRENT_STAYS_SQL})),
ends AS (SELECT visa_type, days, count(*) AS departures FROM stays WHERE finished AND days >= 0 GROUP BY ALL),
risk AS (SELECT e.visa_type, e.days, e.departures, count(*) AS at_risk
         FROM ends e JOIN stays s ON s.visa_type = e.visa_type AND s.days >= e.days GROUP BY ALL)
SELECT visa_type, CAST(days AS INTEGER) AS days, at_risk, departures,
       product(1 - departures / at_risk) OVER (PARTITION BY visa_type ORDER BY days) AS share_staying
FROM risk
"""

PORT_PAIR_REVISITS_SQL = f"""
WITH a AS (SELECT CAST(trunc(admnum) AS BIGINT) AS visitor, arrival_date AS day, min(port_code) AS port
           FROM ({FACT_COLUMNS_SELECT}, admnum FROM arrivals)
           WHERE isfinite(admnum) AND port_code IS NOT NULL AND arrival_date IS NOT NULL GROUP BY ALL),
r AS (SELECT b.port, (SELECT arg_max(a.port, a.day) FROM a WHERE a.visitor = b.visitor AND a.day < b.day) AS first_port FROM a b)
SELECT first_port, count(*) AS revisits, count(*) FILTER (WHERE port <> first_port) AS other_port_revisits,
       count(*) FILTER (WHERE port <> first_port) / count(*) AS share_other
FROM r WHERE first_port IS NOT NULL GROUP BY ALL
"""
