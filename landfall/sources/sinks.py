"""Writers of star schema tables and readers of what was written.

Partitioned writes rebalance on the partition columns by default: AQE then
cuts large partitions into evenly sized files and merges small ones, instead
of one file per partition value from every task (or one task per month, as
a plain repartition by month would give). Rows that arrive already clustered
by the partition columns (raw records ordered by monthly landing file) skip
that shuffle with ``rebalance=False``: Spark's writer sorts each task's rows
by partition value, so each input split becomes about one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def overwrite(df: DataFrame, path: str) -> None:
    """Replaces an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, cols: Sequence[str],
                          rebalance: bool = True) -> None:
    """Replaces a whole partitioned table."""
    if rebalance:
        df = df.hint("rebalance", *cols)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*cols).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, cols: Sequence[str],
                         rebalance: bool = True) -> None:
    """Replaces only the partitions present in ``df``; every other partition is kept.

    ``rebalance=False`` skips the sizing shuffle for outputs that are small or
    already clustered by the partition columns.
    """
    if rebalance:
        df = df.hint("rebalance", *cols)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a written table with its declared schema, in the schema's column order.

    A declared schema keeps partition values as written (no type inference,
    so a code such as '01' stays text). A table that was never written has no rows.
    """
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Column names of the table in ``path``; None where it holds no data.

    A write without rows may leave a folder that has none.
    """
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds data."""
    return stored_columns(spark, path) is not None
