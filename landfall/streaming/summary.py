"""Monthly arrival summary kept current as landing files arrive, restated records included.

Each batch is merged into the current fact. The summary changes by what the merge changed: versions
that are no longer current are taken from their groups, those that became current are added to
theirs. Fact and summary are staged together and then published, so a stop in between is
made good by the next run, and a replayed file, which changes no version, changes no count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.fact import decode_arrivals
from landfall.plans.records import RECORD_KEY
from landfall.streaming.landing import in_months_of, read_landing, run_available, update_months
from landfall.streaming.upsert import STORED, latest_versions, merged_versions

GROUP = ("Year", "Month", "port_code", "country_of_citizenship", "visa_type", "mode_of_travel")
COUNTS = ("arrivals", "stays", "stay_days")


def summarise(versions: DataFrame, sign: int = 1) -> DataFrame:
    """Records, stays with a departure on or after arrival, and their days, per group, times ``sign``."""
    days = F.when(F.col("departure_date") >= F.col("arrival_date"), F.datediff("departure_date", "arrival_date"))
    return versions.select(*GROUP, F.lit(sign).alias("arrivals"), F.when(days.isNotNull(), sign).otherwise(0).alias("stays"),
                           (sign * F.coalesce(days, F.lit(0))).alias("stay_days"))


def added_up(changes: DataFrame) -> DataFrame:
    """Totals per group; groups without a record left are dropped."""
    return (changes.groupBy(*GROUP).agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS]).where("arrivals > 0"))


def update_summary(spark: SparkSession, raw: DataFrame, fact: str, summary: str, staging: str) -> None:
    """Merges a batch of raw records into ``fact`` and applies the changes to ``summary``."""
    rows = decode_arrivals(raw, "landing_file", "landed_at").where(F.col("immigration_id").isNotNull())
    replaced: list[DataFrame] = []

    def new_fact(stored: DataFrame | None) -> DataFrame:
        if stored is not None:
            # An id and a month are equal only as known values, but the parts of a month may be unknown.
            keys = rows.select(*[F.col(c).alias(f"_{c}") for c in RECORD_KEY]).distinct()
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RECORD_KEY]
            replaced.append(stored.select(*STORED).join(keys, same[0] & same[1] & same[2], "left_semi"))
        return merged_versions(rows, stored)

    def new_summary(stored: DataFrame | None) -> DataFrame:
        before = replaced[0] if replaced else None
        changes = summarise(latest_versions(rows if before is None else rows.unionByName(before)))
        if before is not None:
            changes = changes.unionByName(summarise(before, -1))
        return added_up(changes if stored is None else changes.unionByName(stored.select(*GROUP, *COUNTS)))

    update_months(spark, in_months_of(rows), staging, {fact: new_fact, summary: new_summary})


def run_summary_stream(spark: SparkSession, landing_dir: str, output: str, checkpoint: str,
                       files_per_batch: int = 1000) -> None:
    """Applies every landing file not processed yet to the fact and summary under ``output``, then stops."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        update_summary(spark, batch, f"{output}/immigrations_table", f"{output}/monthly_summary",
                       f"{checkpoint}/summaries/batch_{batch_id}")
    run_available(read_landing(spark, landing_dir, files_per_batch), checkpoint, handler)


def current_summary(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/monthly_summary").select(*GROUP, *COUNTS)
