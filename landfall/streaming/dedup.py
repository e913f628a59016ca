"""Deliver each arrival record once, in the version of the earliest landing file.

A record is (Year, Month, immigration_id). The delivered table keeps when each version landed,
so a file that arrives after later ones still puts its earlier versions in their place. Only the
months that a batch touches are read and replaced; a replayed file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.versions import first_version
from landfall.plans.fact import FACT_COLUMNS, decode_arrivals
from landfall.plans.records import LANDING_ORDER, RECORD_KEY
from landfall.streaming.landing import in_months_of, read_landing, run_available, update_months

STORED = (*FACT_COLUMNS, "landing_file", "landed_at")


def first_versions(rows: DataFrame) -> DataFrame:
    """One row per record: the version from the earliest (landed_at, landing_file)."""
    return first_version(rows.select(*STORED), RECORD_KEY, LANDING_ORDER)


def deliver_batch(spark: SparkSession, raw: DataFrame, output: str, staging: str) -> None:
    """Adds the batch's records to ``output``, and replaces versions that landed later than the batch's."""
    rows = decode_arrivals(raw, "landing_file", "landed_at")

    def delivered_months(stored: DataFrame | None) -> DataFrame:
        return first_versions(rows if stored is None else rows.unionByName(stored.select(*STORED)))
    update_months(spark, in_months_of(rows), staging, {output: delivered_months})


def run_first_version_stream(spark: SparkSession, landing_dir: str, output: str,
                             checkpoint: str, files_per_batch: int = 1000) -> None:
    """Delivers the records of every landing file not processed yet, then stops."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        deliver_batch(spark, batch, output, f"{checkpoint}/deliveries/batch_{batch_id}")
    run_available(read_landing(spark, landing_dir, files_per_batch), checkpoint, handler)


def delivered(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*FACT_COLUMNS, "landing_file")
