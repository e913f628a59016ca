"""Arrival reports over the fact: calendars, ports, visitors, stays and flows.

All counts use partial aggregation before the shuffle, so a port that holds a
tenth of the records does not make one task hold a tenth of the rows. Windows
run only on aggregated rows (a port's days, a visitor's distinct dates),
whose size is bounded by the calendar, never by the record count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import decode
from landfall.functions.calendar import days_between, years_between
from landfall.operators.lookup import broadcast_if_small
from landfall.plans.fact import LOAD_ARRIVALS_FACT_SQL, arrivals_fact
from landfall.sources import sinks, tables



def _count(name: str = "arrivals"):
    return F.count(F.lit(1)).alias(name)


# ---------------------------------------------------------------- calendar

def arrivals_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per year and month of the arrival date and day of week (Sunday 1)."""
    d = F.col("arrival_date")
    return (arrivals_fact(spark, root).where(d.isNotNull())
            .groupBy(F.year(d).alias("year"), F.month(d).alias("month"),
                     F.dayofweek(d).alias("dayofweek"))
            .agg(_count()))


def port_day_counts(fact: DataFrame) -> DataFrame:
    """Arrivals and air arrivals per (port_code, arrival_date); NULL port is a group."""
    return (fact.where(F.col("arrival_date").isNotNull())
            .groupBy("port_code", "arrival_date")
            .agg(_count(), F.count_if(F.col("mode_of_travel") == "Air").alias("air_arrivals")))


def daily_port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port and arrival date, with the air arrivals among them."""
    return port_day_counts(arrivals_fact(spark, root))


def _day_window(days_back_from: int, days_back_to: int):
    return (Window.partitionBy("port_code").orderBy(F.unix_date("arrival_date"))
            .rangeBetween(-days_back_from, -days_back_to))


def rolling_7day_port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Each port's trailing seven-calendar-day arrival total on each day it has arrivals.

    A range frame over the day number makes missing days count as zero, so a
    gap never stretches the window.
    """
    daily = port_day_counts(arrivals_fact(spark, root)).drop("air_arrivals")
    return daily.withColumn("arrivals_7d", F.sum("arrivals").over(_day_window(6, 0)))


def arrival_surge_alerts(spark: SparkSession, root: str, min_arrivals: int = 50,
                         factor: float = 3.0, days: int = 28) -> DataFrame:
    """Port-days with at least 50 arrivals and at least 3x the previous 28 days' daily mean."""
    daily = (port_day_counts(arrivals_fact(spark, root)).drop("air_arrivals")
             .where(F.col("port_code").isNotNull()))
    prior = F.coalesce(F.sum("arrivals").over(_day_window(days, 1)), F.lit(0))
    return (daily.withColumn("baseline", prior / F.lit(float(days)))
            .where((F.col("arrivals") >= min_arrivals)
                   & (F.col("arrivals") >= F.lit(factor) * F.col("baseline"))))


def _month_index(year: str = "Year", month: str = "Month"):
    return F.col(year) * 12 + F.col(month) - 1


def port_month_counts(fact: DataFrame) -> DataFrame:
    """Arrivals per (port_code, Year, Month) with all three present."""
    return (fact.where(F.col("port_code").isNotNull() & F.col("Year").isNotNull()
                       & F.col("Month").isNotNull())
            .groupBy("port_code", "Year", "Month").agg(_count()))


def port_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Each port's share of its yearly arrivals falling in each month."""
    counts = port_month_counts(arrivals_fact(spark, root))
    year_total = F.sum("arrivals").over(Window.partitionBy("port_code", "Year"))
    return counts.withColumn("share", F.col("arrivals") / year_total)


def month_over_month_port_change(spark: SparkSession, root: str) -> DataFrame:
    """Each port-month's arrivals beside the immediately preceding calendar month's.

    One window over each port's months (at most twelve a year) looks at the
    previous row and uses it only when it is exactly the month before.
    """
    counts = port_month_counts(arrivals_fact(spark, root)).withColumn("_m", _month_index())
    w = Window.partitionBy("port_code").orderBy("_m")
    prev = F.when(F.lag("_m").over(w) == F.col("_m") - 1, F.lag("arrivals").over(w))
    return (counts.withColumn("prev_arrivals", F.coalesce(prev, F.lit(0)).cast("bigint"))
            .withColumn("change", F.col("arrivals") - F.col("prev_arrivals"))
            .withColumn("pct_change", F.when(F.col("prev_arrivals") != 0,
                                             F.col("change") / F.col("prev_arrivals")))
            .select("port_code", "Year", "Month", "arrivals", "prev_arrivals", "change",
                    "pct_change"))


# ---------------------------------------------------------------- summaries

MONTHLY_SUMMARY_KEYS = ("Year", "Month", "port_code", "country_of_citizenship",
                        "visa_type", "mode_of_travel")


def monthly_summary_table(fact: DataFrame) -> DataFrame:
    """Arrivals per month, port, citizenship, visa and travel mode."""
    return fact.groupBy(*MONTHLY_SUMMARY_KEYS).agg(_count())


def write_monthly_summary(summary: DataFrame, path: str) -> None:
    """Publishes the summary as Parquet partitioned by Year and Month.

    Rebalancing on the partition columns lets AQE size files evenly instead of
    writing one file per month from every task.
    """
    (summary.hint("rebalance", "Year", "Month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("Year", "Month").parquet(path))


def monthly_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the monthly summary under ``output`` (a fresh shared folder by default)."""
    from landfall.session import scratch_path
    path = output or scratch_path(spark, "monthly_summary")
    summary = monthly_summary_table(arrivals_fact(spark, root))
    write_monthly_summary(summary, path)
    return sinks.read_table(spark, path, summary.schema)


VISA_COLUMNS = {"Business": "business", "Pleasure": "pleasure", "Student": "student",
                "Not Reported": "not_reported", "Unknown": "unknown"}


def visa_mix_by_port(spark: SparkSession, root: str) -> DataFrame:
    """One column per decoded visa type with each port's arrivals; zero when none."""
    pivoted = (arrivals_fact(spark, root).groupBy("port_code")
               .pivot("visa_type", list(VISA_COLUMNS)).agg(F.count(F.lit(1))))
    cols = [F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint").alias(n)
            for v, n in VISA_COLUMNS.items()]
    out = pivoted.select("port_code", *cols)
    total = sum((F.col(n) for n in VISA_COLUMNS.values()), F.lit(0).cast("bigint"))
    return out.withColumn("total", total)


def missing_departure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals without a departure date per month and visa type."""
    return (arrivals_fact(spark, root).groupBy("Year", "Month", "visa_type")
            .agg(_count(), F.count_if(F.col("departure_date").isNull()).alias("no_departure"))
            .withColumn("rate", F.col("no_departure") / F.col("arrivals")))


def airline_share_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's share of a port's arrivals per month."""
    counts = (arrivals_fact(spark, root)
              .groupBy("port_code", "Year", "Month", "arrival_airline").agg(_count()))
    total = F.sum("arrivals").over(Window.partitionBy("port_code", "Year", "Month"))
    return counts.withColumn("share", F.col("arrivals") / total)


AGE_BANDS = (("0-17", 0, 17), ("18-34", 18, 34), ("35-54", 35, 54), ("55-74", 55, 74),
             ("75+", 75, 120))


def age_band(age):
    """Age band by inclusive bounds; NULL, negative or above 120 is 'unknown'."""
    expr = None
    for name, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("unknown")


def age_profile_by_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per citizenship and age band (age = Year minus birth year)."""
    fact = arrivals_fact(spark, root)
    return (fact.groupBy("country_of_citizenship",
                         age_band(years_between("birth_year", "Year")).alias("age_band"))
            .agg(_count()))


def stays(fact: DataFrame) -> DataFrame:
    """Stay length in days of each arrival with both dates and no negative stay."""
    stay = days_between(F.col("departure_date"), F.col("arrival_date"))
    return (fact.select("visa_type", stay.alias("stay"))
            .where(F.col("stay").isNotNull() & (F.col("stay") >= 0)))


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean, exact median and longest stay per visa type.

    The exact median keeps a count per distinct stay length, which is bounded
    by the longest stay, not by the number of trips.
    """
    return (stays(arrivals_fact(spark, root)).groupBy("visa_type")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("stay").alias("mean_days"),
                 F.percentile("stay", 0.5).alias("median_days"),
                 F.max("stay").alias("max_days")))


# ---------------------------------------------------------------- visitors

def visitor_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (admnum, arrival_date) pairs with both present."""
    raw = tables.arrivals(spark, root)
    return (raw.select(decode.to_long("admnum").alias("admnum"),
                       decode.sas_date("arrdate").alias("arrival_date"))
            .where(F.col("admnum").isNotNull() & F.col("arrival_date").isNotNull())
            .distinct())


def repeat_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Admission numbers seen on two or more distinct arrival dates."""
    return (visitor_dates(spark, root).groupBy("admnum")
            .agg(F.count(F.lit(1)).alias("visits"), F.min("arrival_date").alias("first_arrival"),
                 F.max("arrival_date").alias("last_arrival"))
            .where(F.col("visits") >= 2))


def visitor_reentry_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive distinct arrival dates of one admission number.

    Deduplicating to one row per visitor and date first bounds each window
    partition by the calendar, even for a visitor with many repeated records.
    """
    w = Window.partitionBy("admnum").orderBy("arrival_date")
    return (visitor_dates(spark, root)
            .withColumn("previous_arrival", F.lag("arrival_date").over(w))
            .where(F.col("previous_arrival").isNotNull())
            .withColumn("gap_days", days_between(F.col("arrival_date"), F.col("previous_arrival"))))


# ---------------------------------------------------------------- raw-field reports

def _citizenship():
    return decode.to_int("i94cit").alias("country_of_citizenship")


def gender_mix_by_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per citizenship and recorded gender, NULLs as groups."""
    return (tables.arrivals(spark, root).groupBy(_citizenship(), F.col("gender"))
            .agg(_count()))


def residence_vs_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """How often arrivals reside in a country other than their citizenship."""
    raw = tables.arrivals(spark, root)
    cit, res = decode.to_int("i94cit"), decode.to_int("i94res")
    elsewhere = res.isNotNull() & ~res.eqNullSafe(cit)
    return (raw.groupBy(cit.alias("country_of_citizenship"))
            .agg(_count(), F.count_if(elsewhere).alias("resident_elsewhere"))
            .withColumn("share_elsewhere", F.col("resident_elsewhere") / F.col("arrivals")))


def overstay_by_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """Departures later than the admitted-until date, per citizenship."""
    raw = tables.arrivals(spark, root)
    checked = raw.select(_citizenship(),
                         decode.admitted_until("dtaddto").alias("until"),
                         decode.sas_date("depdate").alias("departure"))
    return (checked.where(F.col("until").isNotNull() & F.col("departure").isNotNull())
            .groupBy("country_of_citizenship")
            .agg(F.count(F.lit(1)).alias("checked"),
                 F.count_if(F.col("departure") > F.col("until")).alias("overstays"))
            .withColumn("rate", F.col("overstays") / F.col("checked")))


def destination_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals from each port state (trimmed) to each declared state of stay."""
    ports = tables.port_codes(spark, root).select(
        F.col("Code").alias("i94port"), F.trim("State").alias("port_state"))
    raw = tables.arrivals(spark, root).select("i94port", "i94addr")
    return (raw.join(broadcast_if_small(ports), "i94port", "left")
            .groupBy("port_state", F.col("i94addr").alias("destination_state"))
            .agg(_count()))


# ---------------------------------------------------------------- enrichment

def enrich_arrivals(fact: DataFrame, ports: DataFrame, countries: DataFrame) -> DataFrame:
    """Each fact row with its port city, country name, calendar fields and age.

    Both code lists have unique codes, so the left joins keep the row count;
    they are broadcast, so the fact is never shuffled.
    """
    port_names = ports.select(F.col("Code").alias("port_code"), F.col("City").alias("Port_City"),
                              F.col("State").alias("State_Code"))
    country_names = countries.select(F.col("Code").cast("int").alias("country_of_citizenship"),
                                     "Country")
    d = F.col("arrival_date")
    return (fact.join(broadcast_if_small(port_names), "port_code", "left")
            .join(broadcast_if_small(country_names), "country_of_citizenship", "left")
            .select(*[F.col(c) for c in fact.columns], "Port_City", "State_Code", "Country",
                    F.weekofyear(d).alias("arrival_weekofyear"),
                    F.quarter(d).alias("arrival_quarter"),
                    F.dayofweek(d).alias("arrival_dayofweek"),
                    years_between("birth_year", "Year").alias("age")))


def arrivals_enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich_arrivals(arrivals_fact(spark, root), tables.port_codes(spark, root),
                           tables.country_codes(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FACT = f"WITH fact AS ({LOAD_ARRIVALS_FACT_SQL})"
_CIT = ("CASE WHEN isfinite(i94cit) AND i94cit > -2147483649 AND i94cit < 2147483648 "
        "THEN CAST(trunc(i94cit) AS INTEGER) END")
_RES = ("CASE WHEN isfinite(i94res) AND i94res > -2147483649 AND i94res < 2147483648 "
        "THEN CAST(trunc(i94res) AS INTEGER) END")
_SAS = ("CASE WHEN isfinite({c}) AND trunc({c}) BETWEEN -715509 AND 2936549 "
        "THEN DATE '1960-01-01' + CAST(trunc({c}) AS INTEGER) END")

ARRIVALS_BY_WEEKDAY_SQL = f"""{_FACT}
SELECT CAST(year(arrival_date) AS INTEGER) AS year, CAST(month(arrival_date) AS INTEGER) AS month,
       CAST(dayofweek(arrival_date) + 1 AS INTEGER) AS dayofweek, count(*) AS arrivals
FROM fact WHERE arrival_date IS NOT NULL GROUP BY ALL
"""

DAILY_PORT_ARRIVALS_SQL = f"""{_FACT}
SELECT port_code, arrival_date, count(*) AS arrivals,
       count(*) FILTER (WHERE mode_of_travel = 'Air') AS air_arrivals
FROM fact WHERE arrival_date IS NOT NULL GROUP BY ALL
"""

ROLLING_7DAY_PORT_ARRIVALS_SQL = f"""{_FACT},
d AS (SELECT port_code, arrival_date, count(*) AS arrivals FROM fact
      WHERE arrival_date IS NOT NULL GROUP BY ALL)
SELECT a.port_code, a.arrival_date, a.arrivals, CAST(sum(b.arrivals) AS BIGINT) AS arrivals_7d
FROM d a JOIN d b ON a.port_code IS NOT DISTINCT FROM b.port_code
     AND b.arrival_date BETWEEN a.arrival_date - 6 AND a.arrival_date
GROUP BY a.port_code, a.arrival_date, a.arrivals
"""

ARRIVAL_SURGE_ALERTS_SQL = f"""{_FACT},
d AS (SELECT port_code, arrival_date, count(*) AS arrivals FROM fact
      WHERE arrival_date IS NOT NULL AND port_code IS NOT NULL GROUP BY ALL),
b AS (SELECT a.port_code, a.arrival_date, a.arrivals,
             coalesce((SELECT sum(p.arrivals) FROM d p WHERE p.port_code = a.port_code
                       AND p.arrival_date BETWEEN a.arrival_date - 28 AND a.arrival_date - 1), 0) / 28.0
             AS baseline
      FROM d a)
SELECT * FROM b WHERE arrivals >= 50 AND arrivals >= 3 * baseline
"""

PORT_SEASONALITY_SQL = f"""{_FACT},
c AS (SELECT port_code, "Year", "Month", count(*) AS arrivals FROM fact
      WHERE port_code IS NOT NULL AND "Year" IS NOT NULL AND "Month" IS NOT NULL GROUP BY ALL)
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY port_code, "Year") AS share FROM c
"""

MONTH_OVER_MONTH_PORT_CHANGE_SQL = f"""{_FACT},
c AS (SELECT port_code, "Year", "Month", count(*) AS arrivals FROM fact
      WHERE port_code IS NOT NULL AND "Year" IS NOT NULL AND "Month" IS NOT NULL GROUP BY ALL),
j AS (SELECT a.*, coalesce(p.arrivals, 0) AS prev_arrivals FROM c a LEFT JOIN c p
      ON p.port_code = a.port_code AND p."Year" * 12 + p."Month" = a."Year" * 12 + a."Month" - 1)
SELECT port_code, "Year", "Month", arrivals, prev_arrivals, arrivals - prev_arrivals AS change,
       CASE WHEN prev_arrivals <> 0 THEN (arrivals - prev_arrivals) / prev_arrivals END AS pct_change
FROM j
"""

MONTHLY_SUMMARY_SQL = f"""{_FACT}
SELECT "Year", "Month", port_code, country_of_citizenship, visa_type, mode_of_travel,
       count(*) AS arrivals
FROM fact GROUP BY ALL
"""

VISA_MIX_BY_PORT_SQL = f"""{_FACT}
SELECT port_code,
  count(*) FILTER (WHERE visa_type = 'Business') AS business,
  count(*) FILTER (WHERE visa_type = 'Pleasure') AS pleasure,
  count(*) FILTER (WHERE visa_type = 'Student') AS student,
  count(*) FILTER (WHERE visa_type = 'Not Reported') AS not_reported,
  count(*) FILTER (WHERE visa_type = 'Unknown') AS unknown,
  count(*) AS total
FROM fact GROUP BY port_code
"""

MISSING_DEPARTURE_RATE_SQL = f"""{_FACT}
SELECT "Year", "Month", visa_type, count(*) AS arrivals,
       count(*) FILTER (WHERE departure_date IS NULL) AS no_departure,
       (count(*) FILTER (WHERE departure_date IS NULL)) / count(*) AS rate
FROM fact GROUP BY ALL
"""

AIRLINE_SHARE_BY_PORT_SQL = f"""{_FACT},
c AS (SELECT port_code, "Year", "Month", arrival_airline, count(*) AS arrivals FROM fact GROUP BY ALL)
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY port_code, "Year", "Month") AS share FROM c
"""

AGE_PROFILE_BY_CITIZENSHIP_SQL = f"""{_FACT}
SELECT country_of_citizenship,
  CASE WHEN "Year" - birth_year BETWEEN 0 AND 17 THEN '0-17'
       WHEN "Year" - birth_year BETWEEN 18 AND 34 THEN '18-34'
       WHEN "Year" - birth_year BETWEEN 35 AND 54 THEN '35-54'
       WHEN "Year" - birth_year BETWEEN 55 AND 74 THEN '55-74'
       WHEN "Year" - birth_year BETWEEN 75 AND 120 THEN '75+'
       ELSE 'unknown' END AS age_band,
  count(*) AS arrivals
FROM fact GROUP BY ALL
"""

STAY_LENGTH_BY_VISA_SQL = f"""{_FACT},
s AS (SELECT visa_type, departure_date - arrival_date AS stay FROM fact
      WHERE departure_date IS NOT NULL AND arrival_date IS NOT NULL
        AND departure_date - arrival_date >= 0)
SELECT visa_type, count(*) AS trips, avg(stay) AS mean_days,
       CAST(median(stay) AS DOUBLE) AS median_days, CAST(max(stay) AS INTEGER) AS max_days
FROM s GROUP BY visa_type
"""

_VISITOR_DATES = f"""
v AS (SELECT DISTINCT CAST(trunc(admnum) AS BIGINT) AS admnum, {_SAS.format(c='arrdate')} AS arrival_date
      FROM arrivals WHERE isfinite(admnum)),
vd AS (SELECT * FROM v WHERE arrival_date IS NOT NULL)"""

REPEAT_VISITORS_SQL = f"""WITH {_VISITOR_DATES}
SELECT admnum, count(*) AS visits, min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival
FROM vd GROUP BY admnum HAVING count(*) >= 2
"""

VISITOR_REENTRY_GAPS_SQL = f"""WITH {_VISITOR_DATES},
g AS (SELECT admnum, arrival_date,
             lag(arrival_date) OVER (PARTITION BY admnum ORDER BY arrival_date) AS previous_arrival
      FROM vd)
SELECT admnum, arrival_date, previous_arrival,
       CAST(arrival_date - previous_arrival AS INTEGER) AS gap_days
FROM g WHERE previous_arrival IS NOT NULL
"""

GENDER_MIX_BY_CITIZENSHIP_SQL = f"""
SELECT {_CIT} AS country_of_citizenship, gender, count(*) AS arrivals FROM arrivals GROUP BY ALL
"""

RESIDENCE_VS_CITIZENSHIP_SQL = f"""
WITH r AS (SELECT {_CIT} AS cit, {_RES} AS res FROM arrivals)
SELECT cit AS country_of_citizenship, count(*) AS arrivals,
       count(*) FILTER (WHERE res IS NOT NULL AND res IS DISTINCT FROM cit) AS resident_elsewhere,
       (count(*) FILTER (WHERE res IS NOT NULL AND res IS DISTINCT FROM cit)) / count(*) AS share_elsewhere
FROM r GROUP BY cit
"""

OVERSTAY_BY_CITIZENSHIP_SQL = f"""
WITH r AS (
  SELECT {_CIT} AS cit,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
              THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until,
         {_SAS.format(c='depdate')} AS departure
  FROM arrivals)
SELECT cit AS country_of_citizenship, count(*) AS checked,
       count(*) FILTER (WHERE departure > until) AS overstays,
       (count(*) FILTER (WHERE departure > until)) / count(*) AS rate
FROM r WHERE until IS NOT NULL AND departure IS NOT NULL GROUP BY cit
"""

DESTINATION_STATE_FLOWS_SQL = """
SELECT trim(p.State) AS port_state, a.i94addr AS destination_state, count(*) AS arrivals
FROM arrivals a LEFT JOIN port_codes p ON a.i94port = p.Code GROUP BY ALL
"""

ARRIVALS_ENRICHED_SQL = f"""{_FACT}
SELECT f.*, p.City AS Port_City, p.State AS State_Code, c.Country,
       CAST(weekofyear(f.arrival_date) AS INTEGER) AS arrival_weekofyear,
       CAST(quarter(f.arrival_date) AS INTEGER) AS arrival_quarter,
       CAST(dayofweek(f.arrival_date) + 1 AS INTEGER) AS arrival_dayofweek,
       f."Year" - f.birth_year AS age
FROM fact f LEFT JOIN port_codes p ON f.port_code = p.Code
LEFT JOIN country_codes c ON f.country_of_citizenship = c.Code
"""


# ---------------------------------------------------------------- visa classes, states, admissions

def visa_class_mix_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port and raw visa class (B2, WT, F1, ...), with the class's share of the port."""
    raw = tables.arrivals(spark, root).select(F.col("i94port").alias("port_code"),
                                              F.col("visatype").alias("visa_class"))
    counts = raw.groupBy("port_code", "visa_class").agg(_count())
    total = F.sum("arrivals").over(Window.partitionBy("port_code"))
    return counts.withColumn("share", F.col("arrivals") / total)


def port_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per US state: arrivals at its ports, ports in use, and its busiest port's share.

    Counts per port come from a partial aggregate; the ranking window holds at
    most one row per port of a state.
    """
    from landfall.functions.codes import is_us_state
    ports = (tables.port_codes(spark, root).where(is_us_state(F.col("State")))
             .select(F.col("Code").alias("port_code"), F.trim("State").alias("state")))
    per_port = (arrivals_fact(spark, root).select("port_code")
                .join(broadcast_if_small(ports), "port_code")
                .groupBy("state", "port_code").agg(_count()))
    w = Window.partitionBy("state")
    ranked = (per_port.withColumn("_r", F.row_number().over(
        w.orderBy(F.col("arrivals").desc(), F.col("port_code"))))
        .withColumn("_total", F.sum("arrivals").over(w))
        .withColumn("_ports", F.count(F.lit(1)).over(w)))
    return ranked.where(F.col("_r") == 1).select(
        "state", F.col("_total").alias("arrivals"), F.col("_ports").alias("ports"),
        F.col("port_code").alias("busiest_port"),
        (F.col("arrivals") / F.col("_total")).alias("busiest_share"))


def admission_window_by_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """Days from arrival to the admitted-until date, per citizenship: count, mean, median, longest.

    Rows need both dates (admitted-until as a real MMDDYYYY date) and a window
    of zero days or more.
    """
    raw = tables.arrivals(spark, root)
    days = F.datediff(decode.admitted_until("dtaddto"), decode.sas_date("arrdate"))
    windows = (raw.select(_citizenship(), days.alias("days"))
               .where(F.col("days").isNotNull() & (F.col("days") >= 0)))
    return (windows.groupBy("country_of_citizenship")
            .agg(F.count(F.lit(1)).alias("admitted"), F.avg("days").alias("mean_days"),
                 F.percentile("days", 0.5).alias("median_days"), F.max("days").alias("max_days")))


VISA_CLASS_MIX_BY_PORT_SQL = """
WITH c AS (SELECT i94port AS port_code, visatype AS visa_class, count(*) AS arrivals
           FROM arrivals GROUP BY ALL)
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY port_code) AS share FROM c
"""

PORT_STATE_SUMMARY_SQL = f"""{_FACT},
p AS (SELECT Code, trim(State, ' ') AS state FROM port_codes WHERE trim(State, ' ') IN
      ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA',
       'ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK',
       'OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC','PR','GU','VI')),
c AS (SELECT p.state, f.port_code, count(*) AS arrivals FROM fact f JOIN p ON f.port_code = p.Code
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY arrivals DESC, port_code) AS rn,
             sum(arrivals) OVER (PARTITION BY state) AS total, count(*) OVER (PARTITION BY state) AS n
      FROM c)
SELECT state, CAST(total AS BIGINT) AS arrivals, n AS ports, port_code AS busiest_port,
       arrivals / total AS busiest_share
FROM r WHERE rn = 1
"""

ADMISSION_WINDOW_BY_CITIZENSHIP_SQL = f"""
WITH r AS (
  SELECT {_CIT} AS cit,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
              THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
         - {_SAS.format(c='arrdate')} AS days
  FROM arrivals)
SELECT cit AS country_of_citizenship, count(*) AS admitted, avg(days) AS mean_days,
       CAST(median(days) AS DOUBLE) AS median_days, CAST(max(days) AS INTEGER) AS max_days
FROM r WHERE days IS NOT NULL AND days >= 0 GROUP BY cit
"""


def overstay_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Overstays per arrival year and month and raw visa class, as in overstay_by_citizenship.

    Checked rows have both an admitted-until date and a decoded departure
    date; an overstay departs after the admitted-until date.
    """
    raw = tables.arrivals(spark, root)
    checked = raw.select(decode.to_int("i94yr").alias("Year"), decode.to_int("i94mon").alias("Month"),
                         F.col("visatype").alias("visa_class"),
                         decode.admitted_until("dtaddto").alias("until"),
                         decode.sas_date("depdate").alias("departure"))
    return (checked.where(F.col("until").isNotNull() & F.col("departure").isNotNull())
            .groupBy("Year", "Month", "visa_class")
            .agg(F.count(F.lit(1)).alias("checked"),
                 F.count_if(F.col("departure") > F.col("until")).alias("overstays"))
            .withColumn("rate", F.col("overstays") / F.col("checked")))


OVERSTAY_TREND_BY_MONTH_SQL = f"""
WITH r AS (
  SELECT CASE WHEN isfinite(i94yr) THEN CAST(trunc(i94yr) AS INTEGER) END AS "Year",
         CASE WHEN isfinite(i94mon) THEN CAST(trunc(i94mon) AS INTEGER) END AS "Month",
         visatype AS visa_class,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
              THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until,
         {_SAS.format(c='depdate')} AS departure
  FROM arrivals)
SELECT "Year", "Month", visa_class, count(*) AS checked,
       count(*) FILTER (WHERE departure > until) AS overstays,
       (count(*) FILTER (WHERE departure > until)) / count(*) AS rate
FROM r WHERE until IS NOT NULL AND departure IS NOT NULL GROUP BY ALL
"""
