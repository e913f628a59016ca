"""Helpers the operators share: staging, held-out folds, byte views, links inside buckets."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.session import scratch_path

NO_LABEL = np.iinfo(np.int64).max


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh folder in the shared work folder, and read back.

    Later steps start from the files, so a lost executor never repeats the work before them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file's JSON; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset of each text's start (nulls: empty).

    The last offset is the total length.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[ends[0]:ends[-1]], ends - ends[0]


def text_slices(texts: pa.Array, max_bytes: int, max_texts: int = 512):
    """Consecutive slices of ``texts`` of about ``max_bytes`` each (one text at least)."""
    sizes = np.diff(flat_bytes(texts)[1])
    start = total = 0
    for i, size in enumerate(sizes):
        if i - start == max_texts or total and total + size > max_bytes:
            yield texts.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield texts.slice(start)


def spanning_links(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as all pairs of ``near``, at most one per node.

    ``near[i, j]`` says that node ``a[i]`` is linked with node ``b[j]``. Returns two arrays:
    nodes, and the smallest node id of each one's group.
    """
    la, lb = a.copy(), b.copy()
    while True:
        nb = np.minimum(lb, np.where(near, la[:, None], NO_LABEL).min(0, initial=NO_LABEL))
        na = np.minimum(la, np.where(near, nb[None, :], NO_LABEL).min(1, initial=NO_LABEL))
        if (na == la).all() and (nb == lb).all():
            break
        la, lb = na, nb
    ids, labels = np.concatenate([a, b]), np.concatenate([la, lb])
    moved = ids != labels
    return ids[moved], labels[moved]


def group_roots(links: DataFrame) -> DataFrame:
    """(id, root) of every node that ``links`` (src, dst) join with a smaller one; root is the group's smallest node.

    First the links are thinned to one per node: a node keeps that to its smallest partner and
    hands its other partners over to it. What is left are trees, in which each node then jumps
    to its parent's parent until it holds the root.

    A node must have few smaller partners of its own, as those of ``spanning_links`` do.
    Links grow with the corpus, so they are merged and never broadcast.
    """
    links = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src != dst")
    while True:
        links = staged(links.distinct(), "group-links")
        if links.groupBy("src").count().where("count > 1").isEmpty():
            break
        kept = links.withColumn("least", F.min("dst").over(Window.partitionBy("src")))
        links = kept.select(F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(F.col("dst")).alias("src"),
                            F.col("least").alias("dst"))
    roots = links.select(F.col("src").alias("id"), F.col("dst").alias("root"))
    while True:
        above = roots.select(F.col("id").alias("root"), F.col("root").alias("higher"))
        jumped = staged(roots.select("id", "root").join(above.hint("merge"), "root", "left").select(
            "id", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")), "group-roots")
        if jumped.where("moved").isEmpty():
            return jumped.select("id", "root")
        roots = jumped


def pair_blocks(rows: DataFrame, key: str, item: str, block_rows: int) -> DataFrame:
    """Splits each group of ``key`` into blocks, so that every pair of its rows meets somewhere.

    Adds ``lo``, ``hi`` and ``side``: rows with equal (key, lo, hi) are compared in one place.
    A group of up to ``block_rows`` rows is one block (lo = hi). A larger one is dealt over
    several by a hash of ``item``, and each pair of blocks becomes a place of its own, where
    ``side`` tells the two apart. Groups of one row have no pair and are left out.

    The sizes are merged with the rows, not broadcast: Spark can't tell how many rows a Python
    function returns, and there may be millions of groups where its estimate has few.
    """
    sizes = rows.groupBy(key).count().where("count > 1")
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    return (rows.join(sizes.hint("merge"), key)
            .withColumn("side", F.pmod(F.xxhash64(item), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("lo", F.least("side", "other")).withColumn("hi", F.greatest("side", "other"))
            .drop("count", "other"))
