"""Reading a folder of landing files as a stream, and updating stored months from it.

Jobs order files by their own ``landed_at`` and name, never by file times or batches, and
keep what they need to place a file that arrives out of turn. So any number of files may share
a batch, and a landing file may come in several parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.sources.tables import ARRIVALS
from landfall.sources import sinks


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Raw arrival records from the Parquet landing files under ``landing_dir``, ``files_per_batch`` at a time."""
    return (spark.readStream.schema(ARRIVALS)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(landing_dir))


def with_part(raw: DataFrame) -> DataFrame:
    """Adds ``landing_part``, the name of the physical file each row was read from.

    A landing file may be delivered in several; keyed by both names, each is stored once.
    """
    return raw.withColumn("landing_part", F.col("_metadata.file_name"))


def in_months_of(rows: DataFrame) -> Column:
    """Condition on Year and Month that holds in the months of ``rows`` (NULL is a month too).

    The months are literals, so a scan of a table partitioned by Year and Month
    opens only theirs. Their number is bounded by the calendar.
    """
    month = F.concat(F.coalesce(F.col("Year").cast("string"), F.lit("")), F.lit("-"),
                     F.coalesce(F.col("Month").cast("string"), F.lit("")))
    return month.isin([r[0] for r in rows.select(month).distinct().collect()])


def run_available(stream: DataFrame, checkpoint: str,
                  handler: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Processes every landing file present now through ``handler``, then stops."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def update_months(spark: SparkSession, months: Column, staging: str,
                  updates: dict[str, Callable[[DataFrame | None], DataFrame]]) -> None:
    """Replaces the given ``months`` of stored tables, all of them or none.

    ``updates`` maps a table's path to a function that takes its rows of these months (None if
    there is no table yet) and returns the new ones. They are staged in ``staging`` first,
    because Spark cannot replace partitions of a table while reading them. ``staging`` belongs to
    this update alone: once it is marked complete, a further call publishes what it holds, as the
    tables may have lost the months being replaced.
    """
    complete = f"{staging}/complete"
    staged = {path: f"{staging}/{i}" for i, path in enumerate(updates)}
    if not sinks.table_exists(spark, complete):
        for path, update in updates.items():
            stored = spark.read.parquet(path).where(months) if sinks.table_exists(spark, path) else None
            sinks.overwrite(update(stored), staged[path])
        sinks.overwrite(spark.range(0, 1, 1, 1), complete)
    for path, new in staged.items():
        if sinks.table_exists(spark, new):
            sinks.overwrite_partitions(spark.read.parquet(new), path, ["Year", "Month"])
