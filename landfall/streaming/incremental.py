"""Incremental monthly load: landing files extend the fact and the time table.

A file may carry late records of earlier months, so a file's rows are added
beside what earlier files put in the same month: the fact is partitioned by
Year and Month and, inside each month, by the landing file that brought the
rows and the part of it they came in. Replaying a part overwrites only its
own partitions, so a batch may hold any number of parts and files. The time table
gains only dates it does not hold yet. Each batch also appends its landing
audit and its late-record log, keyed by landing file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.fact import FACT_COLUMNS, decode_arrivals, time_dimension
from landfall.plans.quality import landing_audit, late_records
from landfall.plans.star import extend_time_table, run_concurrently
from landfall.sources import sinks
from landfall.streaming.landing import read_landing, run_available, with_part

SOURCE = ("landing_file", "landing_part")
FACT_PARTITIONS = ("Year", "Month", *SOURCE)


def load_batch(spark: SparkSession, raw: DataFrame, output: str) -> None:
    """Adds one batch of raw records (see ``with_part``) to the fact, time table and side outputs.

    The four writes are independent and run as concurrent Spark jobs. Each scans the landing
    files for its own columns, which takes less memory than holding whole records between them.
    """
    fact = decode_arrivals(raw, *SOURCE, "landed_at")
    run_concurrently([
        lambda: sinks.overwrite_partitions(fact.select(*FACT_COLUMNS, *SOURCE), f"{output}/immigrations_table",
                                           FACT_PARTITIONS, rebalance=False),
        lambda: extend_time_table(spark, time_dimension(raw), f"{output}/time_table"),
        lambda: sinks.overwrite_partitions(landing_audit(fact, "landing_part"), f"{output}/landing_file_audit",
                                           SOURCE, rebalance=False),
        lambda: sinks.overwrite_partitions(late_records(fact, "landing_part"), f"{output}/late_record_log", SOURCE),
    ])


def run_incremental_load(spark: SparkSession, landing_dir: str, output: str, checkpoint: str,
                         files_per_batch: int = 1000) -> None:
    """Loads every landing file not loaded yet, oldest first, then stops."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, output)
    run_available(with_part(read_landing(spark, landing_dir, files_per_batch)), checkpoint, handler)


def loaded_fact(spark: SparkSession, output: str) -> DataFrame:
    """The fact as loaded so far: the twelve fact columns."""
    return spark.read.parquet(f"{output}/immigrations_table").select(*FACT_COLUMNS)


def loaded_time(spark: SparkSession, output: str) -> DataFrame:
    from landfall.plans.fact import TIME_COLUMNS
    return spark.read.parquet(f"{output}/time_table").select(*TIME_COLUMNS)


def incremental_monthly_load(spark: SparkSession, landing_dir: str, output: str,
                             checkpoint: str) -> DataFrame:
    run_incremental_load(spark, landing_dir, output, checkpoint)
    return loaded_fact(spark, output)


