"""Delivered SAS7BDAT arrival files: from their bytes to raw records, and on to the fact.

Spark has no SAS source, so each file's bytes are decoded by pandas in a task of its own; all typing,
counting and writing is DataFrame work. A file counts as a whole: one that isn't SAS7BDAT, lacks
a needed column or holds fewer records than it declares gives one row that says so, and no records.

SAS has no NULL: a missing number is a special value and a missing text is blank. Both become
NULL. Trailing blanks only pad a text and are dropped; leading ones belong to it.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.plans.fact import FACT_COLUMNS, decode_arrivals
from landfall.session import scratch_path
from landfall.sources import sinks, tables

RECORD = T.StructType([f for f in tables.ARRIVALS.fields if f.name not in ("landing_file", "landed_at")])
NEEDED = ("cicid", "i94yr", "i94mon", "i94cit", "i94port", "i94mode", "i94visa", "biryear", "airline", "fltno", "arrdate", "depdate")
SAS_DAY_ZERO = pd.Timestamp("1960-01-01")
CHUNK_ROWS = 50_000


def records_of(content: bytes) -> pd.DataFrame:
    """The records of one file with the columns of ``RECORD``, found by name in any case and order.

    Raises ValueError where the file can't be read whole.
    """
    with pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="infer", chunksize=CHUNK_ROWS) as reader:
        declared = reader.row_count
        found = pd.concat([chunk.rename(columns=str.lower) for chunk in reader], ignore_index=True)
    if missing := [c for c in NEEDED if c not in found]:
        raise ValueError(f"lacks the columns {', '.join(missing)}")
    if len(found) != declared:
        raise ValueError(f"holds {len(found)} of {declared} records")
    return found


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file_id, file_name, content in zip(batch["file_id"], batch["file_name"], batch["content"]):
            try:
                found, problem = records_of(content), None
            except Exception as error:      # whatever a damaged file makes the reader raise
                found, problem = pd.DataFrame([{}]), f"{type(error).__name__}: {error}"
            columns = {"file_id": file_id, "file_name": file_name, "problem": problem}
            for field in RECORD.fields:
                values = found[field.name] if field.name in found else pd.Series(None, found.index, dtype="object")
                if isinstance(field.dataType, T.DoubleType):
                    if pd.api.types.is_datetime64_any_dtype(values):
                        values = (values - SAS_DAY_ZERO).dt.days
                    columns[field.name] = pd.to_numeric(values).astype("Float64")
                else:
                    columns[field.name] = values.astype("object").where(values.notna() & (values != ""), None)
            yield pd.DataFrame(columns, index=found.index)


def read_sas_files(files: DataFrame) -> DataFrame:
    """Raw arrival records of ``files`` (file_id, file_name, content), with file_id, file_name and ``problem``.

    ``problem`` is NULL for records. A file that can't be read has one row, which names its problem.
    """
    # Tasks need pandas and pyspark, but not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = T.StructType([files.schema["file_id"], files.schema["file_name"], T.StructField("problem", T.StringType()), *RECORD.fields])
    count = max(files.count(), 1)
    return (files.select("file_id", "file_name", "content").repartitionByRange(count, "file_id")
            .mapInPandas(_decode, T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])))


def load_sas_files(spark: SparkSession, files: DataFrame, output: str) -> DataFrame:
    """Loads delivered files into the fact ``immigrations_table`` (by Year and Month) under ``output``.

    Returns its rows with their file_id. How many records each file gave, or why it gave none, is
    stored under ``_audit/sas_files``. Files are decoded once.
    """
    out = output.rstrip("/")
    staged = scratch_path(spark, "sas-records")
    decoded = read_sas_files(files)
    sinks.overwrite(decoded, staged)
    decoded = sinks.read_table(spark, staged, decoded.schema)
    report = decoded.groupBy("file_id", "file_name", "problem").agg(F.count_if(F.col("problem").isNull()).alias("records"))
    sinks.overwrite(report, f"{out}/_audit/sas_files")
    fact = decode_arrivals(decoded.where(F.col("problem").isNull()), "file_id").select("file_id", *FACT_COLUMNS)
    sinks.overwrite_partitioned(fact, f"{out}/immigrations_table", ["Year", "Month"])
    return sinks.read_table(spark, f"{out}/immigrations_table", fact.schema)


def delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """The delivered files under ``root``: file_id, file_name and content."""
    return spark.read.schema("file_id bigint, file_name string, content binary").parquet(f"{root.rstrip('/')}/arrival_sas_files.parquet")


def sas_landing_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Fact rows of all delivered SAS files under ``root``."""
    return load_sas_files(spark, delivered_files(spark, root), output or scratch_path(spark, "sas-load"))


def sas_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw records of all readable SAS files under ``root``, as they were filed."""
    return read_sas_files(delivered_files(spark, root)).where(F.col("problem").isNull()).drop("problem")
