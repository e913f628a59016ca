"""Per-port daily arrival counts maintained from landing files, late records dropped.

The watermark of a landing file is the latest arrival date of all earlier
files (by landed_at, then name) minus 35 days; a record dated before it (or
without a date) is dropped as late. Each part of a file stores its counts and an entry in a
ledger of landing files: when it landed and its latest arrival date. Which counts are late is
decided from the ledger when they are read. So the result depends neither on the order in which
files arrive nor on how they are split or batched, and a replayed part rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import decode
from landfall.operators.lookup import broadcast_if_small
from landfall.plans.star import run_concurrently
from landfall.sources import sinks
from landfall.streaming.landing import read_landing, run_available, with_part

LATE_AFTER_DAYS = 35
PART = ("landing_file", "landing_part")


def file_watermarks(ledger: DataFrame) -> DataFrame:
    """(landing_file, watermark) from a ledger (landing_file, landed_at, max_date); NULL for the first file.

    The ledger has a row per delivered part, so the window over files stays tiny.
    """
    files = ledger.groupBy("landing_file").agg(F.max("landed_at").alias("landed_at"), F.max("max_date").alias("max_date"))
    earlier = Window.orderBy("landed_at", "landing_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("landing_file", F.date_sub(F.max("max_date").over(earlier), LATE_AFTER_DAYS).alias("watermark"))


def count_batch(spark: SparkSession, raw: DataFrame, output: str) -> None:
    """Stores counts and ledger entries of a batch of raw records (see ``with_part``)."""
    rows = raw.select(F.col("i94port").alias("port_code"), *PART, "landed_at",
                      decode.sas_date("arrdate").alias("arrival_date")).persist()
    try:
        counts = rows.groupBy(*PART, "port_code", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))
        ledger = rows.groupBy(*PART).agg(F.max("landed_at").alias("landed_at"), F.max("arrival_date").alias("max_date"))
        run_concurrently([
            lambda: sinks.overwrite_partitions(counts, f"{output}/part_counts", PART),
            lambda: sinks.overwrite_partitions(ledger, f"{output}/landing_ledger", PART, rebalance=False),
        ])
    finally:
        rows.unpersist()


def run_port_day_counts(spark: SparkSession, landing_dir: str, output: str,
                        checkpoint: str, files_per_batch: int = 1000) -> None:
    """Counts every landing file not processed yet, then stops."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        count_batch(spark, batch, output)
    run_available(with_part(read_landing(spark, landing_dir, files_per_batch)), checkpoint, handler)


def _judged(spark: SparkSession, output: str) -> DataFrame:
    marks = file_watermarks(spark.read.parquet(f"{output}/landing_ledger"))
    kept = F.col("arrival_date").isNotNull() & (F.col("watermark").isNull() | (F.col("arrival_date") >= F.col("watermark")))
    return (spark.read.parquet(f"{output}/part_counts").join(broadcast_if_small(marks), "landing_file")
            .withColumn("kept", kept))


def port_day_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current counts per (port_code, arrival_date) over all processed files."""
    return (_judged(spark, output).where("kept").groupBy("port_code", "arrival_date")
            .agg(F.sum("arrivals").cast("bigint").alias("arrivals")))


def late_row_count(spark: SparkSession, output: str) -> DataFrame:
    """Number of rows dropped as late."""
    return _judged(spark, output).where("NOT kept").agg(F.coalesce(F.sum("arrivals"), F.lit(0)).alias("late_rows"))
