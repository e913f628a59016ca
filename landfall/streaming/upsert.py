"""Merge landing files into a current fact, restated records replacing older versions.

A record is (Year, Month, immigration_id); its current version is the one
from the latest landed file (ties by the greater file name). A merge reads
only the months a batch touches, picks the newest version per record with a
grouped max (partial aggregation, no sort of whole months) and replaces exactly those
months in the table. Merging a file twice picks the same versions, so a replay
leaves the table unchanged, and merging files one by one or in another order equals merging them
at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.versions import latest_version
from landfall.plans.fact import FACT_COLUMNS, decode_arrivals
from landfall.plans.records import LANDING_ORDER, RECORD_KEY
from landfall.streaming.landing import in_months_of, read_landing, run_available, update_months

STORED = (*FACT_COLUMNS, "landing_file", "landed_at")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per record: the version with the greatest (landed_at, landing_file)."""
    return latest_version(rows.select(*STORED), RECORD_KEY, LANDING_ORDER)


def merged_versions(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Current versions over the ``stored`` ones and the rows of ``batch``."""
    return latest_versions(batch if stored is None else batch.select(*STORED).unionByName(stored.select(*STORED)))


def merge_batch(spark: SparkSession, batch: DataFrame, table: str, staging: str) -> None:
    """Merges decoded rows (fact columns, landing_file, landed_at) into ``table``; see ``update_months``."""
    update_months(spark, in_months_of(batch), staging, {table: lambda stored: merged_versions(batch, stored)})


def run_upsert_stream(spark: SparkSession, landing_dir: str, table: str,
                      checkpoint: str, files_per_batch: int = 1000) -> None:
    """Merges every landing file not merged yet, then stops."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = decode_arrivals(batch, "landing_file", "landed_at")
        merge_batch(spark, rows, table, f"{checkpoint}/merges/batch_{batch_id}")
    run_available(read_landing(spark, landing_dir, files_per_batch), checkpoint, handler)


def current_fact(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*FACT_COLUMNS, "landing_file")
