"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written to the shared
work folder and read back as the next stage's documents. A stage that is lost or fails can so
be run again from the files before it. Side tables (labels, benchmark) are read from ``root``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import bpe, contamination, near_text, secrets, toxicity
from landfall.llm.common import staged, table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents scored as toxic."""
    return toxicity.drop_toxic(spark, docs, root)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return near_text.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return contamination.drop_contaminated(spark, docs, root)


def mask_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces secrets in the texts by a mask; every document stays."""
    return secrets.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_credentials),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the documents under ``root`` that pass every stage."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"corpus-{name}")
    return docs
