"""Data quality: input audits, constraint reports, quarantine and cleanup of the fact.

Checks that compare the fact with a code list broadcast the list (a proven
small bound) and count violations with one pass of conditional counts; only
the key-uniqueness check shuffles, on the key alone, with partial counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions import decode, geo
from landfall.functions.codes import is_invalid_country
from landfall.operators.lookup import broadcast_if_small
from landfall.plans.fact import (ARRIVALS_FACT_WITH_SOURCE_SQL, FACT_COLUMNS,
                                 LOAD_ARRIVALS_FACT_SQL, arrivals_fact, decode_arrivals,
                                 time_dimension)
from landfall.sources import sinks, tables



def _rows(pairs: list[tuple[str, DataFrame]]) -> DataFrame:
    """Stacks one-row, one-column count frames into (check, violations) rows."""
    frames = [df.select(F.lit(name).alias("check"), F.col(df.columns[0]).cast("bigint")
                        .alias("violations")) for name, df in pairs]
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- audits

def input_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each raw input, repeated rows and rows with NULLs included."""
    frames = [tables.read_input(spark, root, name).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("source"), "rows")
              for name in tables.INPUT_NAMES]
    return reduce(DataFrame.unionByName, frames)


def input_row_audit(spark: SparkSession, root: str) -> DataFrame:
    return input_row_counts(spark, root)


def unreadable_values(name: str, schema: T.StructType) -> dict[str, Column]:
    """Per column of the raw input ``name`` that can hold them: whether a known value can't be read as what it stands for."""
    decoded = dict.fromkeys(("cicid", "i94yr", "i94mon", "i94cit", "biryear"), decode.to_int) | dict.fromkeys(
        ("arrdate", "depdate"), decode.sas_date) if name == "arrivals" else {}
    coordinates = F.col("coordinates")
    special = {
        "dtadfile": lambda: decode.date_of_digits("dtadfile", "yyyyMMdd").isNull(),
        "dtaddto": lambda: decode.admitted_until("dtaddto").isNull(),
        "coordinates": lambda: (geo.parse_float(geo.longitude_text(coordinates)).isNull()
                                | geo.parse_float(geo.latitude_text(coordinates)).isNull()),
        "Latitude": lambda: geo.degrees(F.col("Latitude"), 90, "N", "S").isNull(),
        "Longitude": lambda: geo.degrees(F.col("Longitude"), 180, "E", "W").isNull(),
    }
    found = {}
    for field in schema.fields:
        if field.name in decoded:
            found[field.name] = decoded[field.name](field.name).isNull()
        elif field.name in special:
            found[field.name] = special[field.name]()
        elif isinstance(field.dataType, T.DoubleType):
            found[field.name] = F.isnan(field.name) | (F.abs(field.name) == float("inf"))
    return found


def column_report(named: dict[str, DataFrame]) -> DataFrame:
    """(source, column_name, rows, missing, unreadable) of every column of the ``named`` raw inputs.

    One scan and one row of counts per input, however many columns it has.
    """
    def of(name: str, table: DataFrame) -> DataFrame:
        unreadable = unreadable_values(name, table.schema)
        columns = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("missing"),
                            (F.count_if(F.col(c).isNotNull() & unreadable[c]) if c in unreadable
                             else F.lit(0).cast("long")).alias("unreadable")) for c in table.columns]
        return (table.agg(F.count(F.lit(1)).alias("rows"), F.array(*columns).alias("columns"))
                .select(F.lit(name).alias("source"), "rows", F.inline("columns"))
                .select("source", "column_name", "rows", "missing", "unreadable"))
    return reduce(DataFrame.unionByName, [of(*item) for item in named.items()])


def input_column_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unreadable values of every column of the seven raw inputs."""
    return column_report({name: tables.read_input(spark, root, name) for name in tables.INPUT_NAMES})


def landing_audit(fact_with_source: DataFrame, *by: str) -> DataFrame:
    """Rows per landing file and arrival month, with rows whose arrival date failed to decode."""
    return (fact_with_source.groupBy("landing_file", *by, "Year", "Month")
            .agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("arrival_date").isNull()).alias("bad_arrival_date"))
            .select("landing_file", "landed_at", "Year", "Month", "rows", "bad_arrival_date", *by))


def landing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return landing_audit(arrivals_fact(spark, root, "landing_file", "landed_at"))


# Records landing more than this many days after their arrival date are logged.
LATE_AFTER_DAYS = 40


def late_records(fact_with_source: DataFrame, *also: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Records whose landing date (UTC) is more than ``days`` after their arrival date."""
    late = F.datediff(decode.utc_date(F.col("landed_at")), F.col("arrival_date"))
    return (fact_with_source.where(F.col("arrival_date").isNotNull())
            .select("immigration_id", "Year", "Month", "landing_file", "arrival_date",
                    late.alias("days_late"), *also)
            .where(F.col("days_late") > days))


def late_record_log(spark: SparkSession, root: str) -> DataFrame:
    return late_records(arrivals_fact(spark, root, "landing_file", "landed_at"))


# ---------------------------------------------------------------- code coverage

def _flagged_codes(codes: DataFrame, key: str, as_type: str, flag: str) -> DataFrame:
    return codes.select(F.col("Code").cast(as_type).alias(key), F.lit(True).alias(flag))


def unmatched_port_codes(spark: SparkSession, root: str) -> DataFrame:
    """Arrival port codes (NULL included) absent from the port list, with their volumes."""
    raw = tables.arrivals(spark, root).select("i94port", decode.to_int("i94mon").alias("m"))
    known = tables.port_codes(spark, root).select(F.col("Code").alias("i94port"))
    return (raw.join(broadcast_if_small(known), "i94port", "left_anti")
            .groupBy("i94port")
            .agg(F.count(F.lit(1)).alias("arrivals"), F.min("m").alias("first_month"),
                 F.max("m").alias("last_month")))


def unmatched_citizenship_codes(spark: SparkSession, root: str) -> DataFrame:
    """Citizenship codes missing from the country list or naming an invalid entry."""
    raw = tables.arrivals(spark, root).select(decode.to_int("i94cit").alias("country_of_citizenship"))
    names = tables.country_codes(spark, root).select(
        F.col("Code").cast("int").alias("country_of_citizenship"), "Country")
    counts = raw.groupBy("country_of_citizenship").agg(F.count(F.lit(1)).alias("arrivals"))
    joined = counts.join(broadcast_if_small(names), "country_of_citizenship", "left")
    status = (F.when(F.col("Country").isNull(), "missing")
              .when(is_invalid_country(F.col("Country")), "invalid"))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select("country_of_citizenship", "status", "arrivals"))


# ---------------------------------------------------------------- constraints

def _with_lookup_flags(fact: DataFrame, ports: DataFrame, countries: DataFrame) -> DataFrame:
    port_flag = _flagged_codes(ports, "port_code", "string", "_port_known")
    country_flag = _flagged_codes(countries, "country_of_citizenship", "int", "_country_known")
    return (fact.join(broadcast_if_small(port_flag), "port_code", "left")
            .join(broadcast_if_small(country_flag), "country_of_citizenship", "left"))


def _repeated_values(df: DataFrame, col: str) -> DataFrame:
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("v")))


FACT_CHECKS = ("immigration_id_null", "arrival_date_null", "departure_date_null",
               "port_code_unknown", "citizenship_unknown")


def constraint_violations(fact: DataFrame, ports: DataFrame, countries: DataFrame,
                          country_table: DataFrame, city_table: DataFrame) -> DataFrame:
    """Violations of the star schema's documented keys, NOT NULLs and foreign keys.

    The five row-level checks are conditional counts of one fact scan,
    unpivoted into rows; key repetition needs its own grouping by the key.
    """
    flagged = _with_lookup_flags(fact, ports, countries)
    one_pass = flagged.agg(
        F.count_if(F.col("immigration_id").isNull()).alias("immigration_id_null"),
        F.count_if(F.col("arrival_date").isNull()).alias("arrival_date_null"),
        F.count_if(F.col("departure_date").isNull()).alias("departure_date_null"),
        F.count_if(F.col("_port_known").isNull()).alias("port_code_unknown"),
        F.count_if(F.col("_country_known").isNull()).alias("citizenship_unknown"))
    row_checks = one_pass.unpivot([], list(FACT_CHECKS), "check", "violations")
    return row_checks.unionByName(_rows([
        ("immigration_id_repeated", _repeated_values(fact, "immigration_id")),
        ("country_code_repeated", _repeated_values(country_table, "Country_code")),
        ("city_port_repeated", _repeated_values(city_table, "Port_Code")),
    ]))


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    from landfall.plans.dimensions import city_temperature_dimension, country_dimension
    ports = tables.port_codes(spark, root)
    countries = tables.country_codes(spark, root)
    return constraint_violations(
        arrivals_fact(spark, root), ports, countries,
        country_dimension(countries, tables.country_temperatures(spark, root)),
        city_temperature_dimension(ports, tables.city_temperatures(spark, root)))


def time_coverage(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Fact dates missing from the time dimension, and time rows no fact row uses.

    One pass over the fact counts arrival and departure rows per date (a
    partial aggregate, so the result is one row per distinct date); those
    few rows are then compared with the calendar.
    """
    per_date = (fact.select(F.explode(F.array(
        F.struct(F.col("arrival_date").alias("d"), F.lit(1).alias("a"), F.lit(0).alias("p")),
        F.struct(F.col("departure_date").alias("d"), F.lit(0).alias("a"), F.lit(1).alias("p"))
    )).alias("t")).where(F.col("t.d").isNotNull())
        .groupBy(F.col("t.d").alias("d"))
        .agg(F.sum("t.a").alias("arrivals"), F.sum("t.p").alias("departures")))
    calendar = time.select(F.col("sas_date").alias("d"), F.lit(True).alias("_known"))
    both = per_date.join(calendar, "d", "full_outer")
    counts = both.agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("arrivals"))), F.lit(0))
        .alias("arrival_date_missing"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("departures"))), F.lit(0))
        .alias("departure_date_missing"),
        F.count_if(F.col("_known") & F.col("arrivals").isNull()).alias("time_date_unused"))
    names = ["arrival_date_missing", "departure_date_missing", "time_date_unused"]
    return (counts.unpivot([], names, "check", "violations")
            .select("check", F.col("violations").cast("bigint")))


def fact_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.arrivals(spark, root)
    return time_coverage(decode_arrivals(raw), time_dimension(raw))


# ---------------------------------------------------------------- cleanup

def dedupe_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct fact row; NULLs compare equal."""
    return arrivals_fact(spark, root).distinct()


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose immigration_id and arrival_date are both present."""
    return arrivals_fact(spark, root).dropna(subset=["immigration_id", "arrival_date"])


def restated_record_ids(fact: DataFrame) -> DataFrame:
    """Record ids whose (Year, Month, id) appears with more than one departure date."""
    return (fact.where(F.col("immigration_id").isNotNull())
            .groupBy("Year", "Month", "immigration_id")
            .agg(F.count_distinct(F.coalesce(F.col("departure_date").cast("string"),
                                             F.lit("none"))).alias("versions"))
            .where(F.col("versions") > 1).select("immigration_id"))


def arrival_by_id(spark: SparkSession, root: str, record_id: int | None = None) -> DataFrame:
    """Every fact row of one record id, repeats and restatements included.

    Without an id, the smallest id of a restated record is looked up (a
    one-row join, so nothing is collected). With one, the scan skips row
    groups by the raw number, which is less than 1 away from the id it
    truncates to.
    """
    if record_id is not None:
        near = (F.col("cicid") > float(record_id - 1)) & (F.col("cicid") < float(record_id + 1))
        return (decode_arrivals(tables.arrivals(spark, root).where(near))
                .where(F.col("immigration_id") == record_id))
    fact = arrivals_fact(spark, root)
    wanted = restated_record_ids(fact).agg(F.min("immigration_id").alias("immigration_id"))
    return fact.join(F.broadcast(wanted), "immigration_id").select(*FACT_COLUMNS)


QUARANTINE_REASONS = ("bad_arrival_date", "bad_departure_date", "departure_before_arrival",
                      "unknown_citizenship", "unknown_port")


def validate_arrivals(raw: DataFrame, ports: DataFrame, countries: DataFrame) -> DataFrame:
    """Decoded arrivals with ``reasons``: the failed checks in alphabetical order."""
    fact = decode_arrivals(raw, "depdate", "landing_file")
    flagged = _with_lookup_flags(fact, ports, countries)
    arr, dep = F.col("arrival_date"), F.col("departure_date")
    checks = {
        "bad_arrival_date": arr.isNull(),
        "bad_departure_date": F.col("depdate").isNotNull() & dep.isNull(),
        "departure_before_arrival": arr.isNotNull() & dep.isNotNull() & (dep < arr),
        "unknown_citizenship": F.col("_country_known").isNull(),
        "unknown_port": F.col("_port_known").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]))
    return flagged.withColumn("reasons", reasons)


def quarantine_invalid_arrivals(spark: SparkSession, root: str,
                                output: str | None = None) -> DataFrame:
    """Writes passing rows to the fact and failing rows, with reasons, to a quarantine.

    Validation is a deterministic function of each input row, so the two
    writes (each a scan of the input) split the rows exactly: passing plus
    quarantined rows equal the input rows, also when a lost task is recomputed.
    No copy of the validated input is staged.
    """
    from landfall.session import scratch_path
    base = output or scratch_path(spark, "quarantine")
    validated = validate_arrivals(tables.arrivals(spark, root), tables.port_codes(spark, root),
                                  tables.country_codes(spark, root))
    passing = validated.where(F.size("reasons") == 0).select(*FACT_COLUMNS)
    failing = validated.where(F.size("reasons") > 0).select("immigration_id", "landing_file",
                                                            "reasons")
    sinks.overwrite_partitioned(passing, f"{base}/immigrations_table", ["Year", "Month"],
                                rebalance=False)
    sinks.overwrite(failing, f"{base}/quarantine")
    return sinks.read_table(spark, f"{base}/quarantine", failing.schema)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FACT = f"WITH fact AS ({LOAD_ARRIVALS_FACT_SQL})"
_FACT_SRC = f"WITH fact AS ({ARRIVALS_FACT_WITH_SOURCE_SQL})"

INPUT_ROW_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS source, count(*) AS rows FROM {n}" for n in tables.INPUT_NAMES)

LANDING_FILE_AUDIT_SQL = f"""{_FACT_SRC}
SELECT landing_file, max(landed_at) AS landed_at, "Year", "Month", count(*) AS rows,
       count(*) FILTER (WHERE arrival_date IS NULL) AS bad_arrival_date
FROM fact GROUP BY landing_file, "Year", "Month"
"""

LATE_RECORD_LOG_SQL = f"""{_FACT_SRC}
SELECT immigration_id, "Year", "Month", landing_file, arrival_date,
       CAST(CAST(landed_at AS DATE) - arrival_date AS INTEGER) AS days_late
FROM fact WHERE arrival_date IS NOT NULL AND CAST(landed_at AS DATE) - arrival_date > 40
"""

UNMATCHED_PORT_CODES_SQL = """
SELECT i94port, count(*) AS arrivals,
       min(CASE WHEN isfinite(i94mon) THEN CAST(trunc(i94mon) AS INTEGER) END) AS first_month,
       max(CASE WHEN isfinite(i94mon) THEN CAST(trunc(i94mon) AS INTEGER) END) AS last_month
FROM arrivals a WHERE NOT EXISTS (SELECT 1 FROM port_codes p WHERE p.Code = a.i94port)
GROUP BY i94port
"""

UNMATCHED_CITIZENSHIP_CODES_SQL = """
WITH r AS (SELECT CASE WHEN isfinite(i94cit) AND i94cit > -2147483649 AND i94cit < 2147483648
                  THEN CAST(trunc(i94cit) AS INTEGER) END AS cit FROM arrivals),
c AS (SELECT cit, count(*) AS arrivals FROM r GROUP BY cit),
j AS (SELECT c.*, cc.Country FROM c LEFT JOIN country_codes cc ON c.cit = cc.Code)
SELECT cit AS country_of_citizenship,
       CASE WHEN Country IS NULL THEN 'missing' ELSE 'invalid' END AS status, arrivals
FROM j WHERE Country IS NULL OR starts_with(Country, 'INVALID')
   OR starts_with(Country, 'No Country Code') OR starts_with(Country, 'Collapsed')
"""

_COUNTRY_TABLE = """
ct_r AS (SELECT * FROM country_temperatures WHERE dt > DATE '1999-12-31' AND AverageTemperature IS NOT NULL),
ct_l AS (SELECT * FROM ct_r WHERE dt = (SELECT max(dt) FROM ct_r r2 WHERE r2.Country = ct_r.Country)),
country_table AS (
  SELECT DISTINCT CAST(c.Code AS INTEGER) AS Country_code, c.Country, ct_l.dt,
         ct_l.AverageTemperature, ct_l.AverageTemperatureUncertainty
  FROM country_codes c LEFT JOIN ct_l ON upper(c.Country) = upper(ct_l.Country)),
cy_r AS (SELECT * FROM city_temperatures WHERE dt > DATE '1999-12-31' AND Country = 'United States'),
cy_l AS (SELECT * FROM cy_r WHERE dt = (SELECT max(dt) FROM cy_r r2 WHERE r2.City = cy_r.City)),
city_table AS (
  SELECT DISTINCT p.Code AS Port_Code, p.City, cy_l.dt, cy_l.AverageTemperature,
         cy_l.AverageTemperatureUncertainty
  FROM port_codes p JOIN cy_l ON upper(p.City) = upper(cy_l.City) WHERE p.City IS NOT NULL)"""

CONSTRAINT_REPORT_SQL = f"""{_FACT}, {_COUNTRY_TABLE}
SELECT 'immigration_id_null' AS "check", count(*) FILTER (WHERE immigration_id IS NULL) AS violations FROM fact
UNION ALL SELECT 'immigration_id_repeated', count(*) FROM
  (SELECT immigration_id FROM fact WHERE immigration_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'arrival_date_null', count(*) FILTER (WHERE arrival_date IS NULL) FROM fact
UNION ALL SELECT 'departure_date_null', count(*) FILTER (WHERE departure_date IS NULL) FROM fact
UNION ALL SELECT 'port_code_unknown', count(*) FROM fact f
  WHERE f.port_code IS NULL OR NOT EXISTS (SELECT 1 FROM port_codes p WHERE p.Code = f.port_code)
UNION ALL SELECT 'citizenship_unknown', count(*) FROM fact f
  WHERE f.country_of_citizenship IS NULL
     OR NOT EXISTS (SELECT 1 FROM country_codes c WHERE c.Code = f.country_of_citizenship)
UNION ALL SELECT 'country_code_repeated', count(*) FROM
  (SELECT Country_code FROM country_table GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'city_port_repeated', count(*) FROM
  (SELECT Port_Code FROM city_table GROUP BY 1 HAVING count(*) > 1)
"""

FACT_TIME_COVERAGE_SQL = f"""{_FACT},
t AS (SELECT arrival_date AS d FROM fact WHERE arrival_date IS NOT NULL
      UNION SELECT departure_date FROM fact WHERE departure_date IS NOT NULL)
SELECT 'arrival_date_missing' AS "check", count(*) FILTER (WHERE arrival_date IS NOT NULL
       AND arrival_date NOT IN (SELECT d FROM t)) AS violations FROM fact
UNION ALL SELECT 'departure_date_missing', count(*) FILTER (WHERE departure_date IS NOT NULL
       AND departure_date NOT IN (SELECT d FROM t)) FROM fact
UNION ALL SELECT 'time_date_unused', count(*) FROM t WHERE d NOT IN
       (SELECT arrival_date FROM fact WHERE arrival_date IS NOT NULL
        UNION SELECT departure_date FROM fact WHERE departure_date IS NOT NULL)
"""

DEDUPE_ARRIVALS_SQL = f"{_FACT} SELECT DISTINCT * FROM fact"

DROP_NULL_KEYS_SQL = f"{_FACT} SELECT * FROM fact WHERE immigration_id IS NOT NULL AND arrival_date IS NOT NULL"

ARRIVAL_BY_ID_SQL = f"""{_FACT},
r AS (SELECT min(immigration_id) AS id FROM (
  SELECT immigration_id FROM fact WHERE immigration_id IS NOT NULL
  GROUP BY "Year", "Month", immigration_id
  HAVING count(DISTINCT coalesce(CAST(departure_date AS VARCHAR), 'none')) > 1))
SELECT fact.* FROM fact JOIN r ON fact.immigration_id = r.id
"""

QUARANTINE_INVALID_ARRIVALS_SQL = f"""
WITH f AS ({ARRIVALS_FACT_WITH_SOURCE_SQL.replace('FROM arrivals', ', depdate FROM arrivals')}),
r AS (
  SELECT immigration_id, landing_file, list_filter([
    CASE WHEN arrival_date IS NULL THEN 'bad_arrival_date' END,
    CASE WHEN depdate IS NOT NULL AND departure_date IS NULL THEN 'bad_departure_date' END,
    CASE WHEN departure_date < arrival_date THEN 'departure_before_arrival' END,
    CASE WHEN country_of_citizenship IS NULL OR NOT EXISTS
         (SELECT 1 FROM country_codes c WHERE c.Code = f.country_of_citizenship) THEN 'unknown_citizenship' END,
    CASE WHEN port_code IS NULL OR NOT EXISTS
         (SELECT 1 FROM port_codes p WHERE p.Code = f.port_code) THEN 'unknown_port' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM f)
SELECT * FROM r WHERE len(reasons) > 0
"""


def _column_report_sql(name: str) -> str:
    number = "NOT (isfinite({c}) AND trunc({c}) BETWEEN {low} AND {high})"
    rules = {c: number.format(c=c, low=-2147483648, high=2147483647) for c in ("cicid", "i94yr", "i94mon", "i94cit", "biryear")}
    rules |= {c: number.format(c=c, low=-715509, high=2936549) for c in ("arrdate", "depdate")}
    rules["dtadfile"] = "NOT regexp_full_match(dtadfile, '[0-9]{8}') OR try_strptime(dtadfile, '%Y%m%d') IS NULL OR dtadfile < '0001'"
    rules["dtaddto"] = "NOT regexp_full_match(dtaddto, '[0-9]{8}') OR try_strptime(dtaddto, '%m%d%Y') IS NULL OR right(dtaddto, 4) = '0000'"
    rules["coordinates"] = ("try_cast(trim(split_part(coordinates, ',', 1), ' ') AS FLOAT) IS NULL"
                            " OR try_cast(trim(split_part(coordinates, ',', 2), ' ') AS FLOAT) IS NULL")
    rules |= {c: f"NOT regexp_full_match({c}, '[0-9]+([.][0-9]+)?[{ends}]') OR try_cast(left({c}, -1) AS DOUBLE) > {most}"
              for c, ends, most in (("Latitude", "NS", 90), ("Longitude", "EW", 180))}
    fields = tables.INPUT_SCHEMAS[name].fields
    rules = {f.name: rules.get(f.name, f"NOT isfinite({f.name})" if isinstance(f.dataType, T.DoubleType) else "false") for f in fields}
    counts = ", ".join(f"{{'name': '{c}', 'missing': count(*) FILTER (WHERE \"{c}\" IS NULL), "
                       f"'unreadable': count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND ({rule}))}}" for c, rule in rules.items())
    return f"""SELECT '{name}' AS source, c.name AS column_name, n AS rows, c.missing, c.unreadable
               FROM (SELECT count(*) AS n, [{counts}] AS columns FROM {name}), unnest(columns) AS u(c)"""


INPUT_COLUMN_REPORT_SQL = " UNION ALL ".join(map(_column_report_sql, tables.INPUT_NAMES))
