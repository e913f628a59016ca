"""Version history of arrival records, extended as landing files arrive and mended when one is withdrawn.

The stored table holds one row per version with its span, and when each landing file showed it.
That is enough to place a file that arrives late: a version that it brings splits the span of the
one around it. Files loaded one by one, in any order or twice, give what all at once give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.versions import rows_of_spans
from landfall.plans.fact import FACT_COLUMNS, decode_arrivals
from landfall.plans.records import LANDING_ORDER, SPAN_COLUMNS, record_history
from landfall.sources import sinks
from landfall.streaming.landing import in_months_of, read_landing, run_available, update_months


def extend_history(spark: SparkSession, raw: DataFrame, table: str, staging: str) -> None:
    """Adds a batch of raw records to the history in ``table``, rewriting only the months it touches."""
    rows = decode_arrivals(raw, *LANDING_ORDER)

    def spans(stored: DataFrame | None) -> DataFrame:
        return record_history(rows if stored is None else rows.unionByName(rows_of_spans(stored)))
    update_months(spark, in_months_of(rows), staging, {table: spans})


def run_history_stream(spark: SparkSession, landing_dir: str, table: str, checkpoint: str,
                       files_per_batch: int = 1000) -> None:
    """Adds every landing file not processed yet, then stops."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        extend_history(spark, batch, table, f"{checkpoint}/history/batch_{batch_id}")
    run_available(read_landing(spark, landing_dir, files_per_batch), checkpoint, handler)


def withdraw(spark: SparkSession, table: str, landing_file: str, staging: str) -> None:
    """Takes a landing file back out: its records get the versions that the other files showed.

    Only months that hold records of the file are rewritten. A file that isn't there changes
    nothing, and loading it anew restores the history from before.
    """
    from_file = F.exists("seen", lambda at: at["landing_file"] == landing_file)

    def without(stored: DataFrame) -> DataFrame:
        return record_history(rows_of_spans(stored).where(F.col("landing_file") != landing_file))
    update_months(spark, in_months_of(spark.read.parquet(table).where(from_file)), staging, {table: without})
    # Months of which nothing is left were not among the rows written.
    emptied = spark.read.parquet(table).where(from_file).select("Year", "Month").distinct().collect()
    no_rows = spark.read.parquet(table).drop("Year", "Month").limit(0)
    for month in emptied:       # at most the months of one file
        year, month = ("__HIVE_DEFAULT_PARTITION__" if part is None else part for part in month)
        sinks.overwrite(no_rows, f"{table}/Year={year}/Month={month}")


def current_versions(spark: SparkSession, table: str) -> DataFrame:
    """The fact as of now: each record's last version, with the latest landing file that showed it."""
    return (spark.read.parquet(table).where(F.col("valid_to").isNull())
            .select(*FACT_COLUMNS, F.element_at("seen", -1)["landing_file"].alias("landing_file")))


def stored_history(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*FACT_COLUMNS, *SPAN_COLUMNS)
