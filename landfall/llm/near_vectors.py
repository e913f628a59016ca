"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products inside them.

Centers are fitted on a bounded sample; every vector is then compared. A vector lives in the
cell of its nearest center and also visits each cell whose border is within half the largest
distance that linked vectors can have. Of two linked vectors on both sides of a border, one
is always that close to it, so no link is lost to the cells. Vectors of each length have
cells of their own.

Exact copies are compared as one vector. Large cells are split into blocks, and a block
reports counts per vector and links that keep its groups together, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import group_roots, spanning_links, staged, table


# Vectors compared at once: those that live in a cell, against all that are in it.
OWN_ROWS, OTHER_ROWS = 1024, 8192


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(sample: np.ndarray, cells: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Unit centers of ``cells`` groups of the unit vectors in ``sample``."""
    rng = np.random.default_rng(seed)
    centers = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        home = (sample @ centers.T).argmax(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centers)
    return np.unique(centers, axis=0)


def cells_of(vectors: np.ndarray, centers: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit vector, and [vectors, cells] whether it lives in or visits a cell."""
    products = vectors @ centers.T
    home = products.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centers @ centers.T, 0))[home]
    reach = np.sqrt(2 - 2 * similarity) / 2
    return home, products.max(1)[:, None] - products <= reach * apart + 1e-9


def _block_links(block: pa.Table, similarity: float) -> pa.Table:
    """Weighted link counts and spanning links between a cell's own vectors and others in it.

    Two vectors of one cell meet twice, and so do two that visit each other's cells; each time
    the cell's own one counts the other. Where only one visits, both are counted here.
    """
    ids, home, role, copies = (block[c].to_numpy() for c in ("id", "home", "role", "copies"))
    vectors, cells = np.stack(block["unit"].to_numpy()), block["cells"].to_numpy()
    a, b = np.flatnonzero(role == 0), np.flatnonzero(role == 1)
    near = (vectors[a] @ vectors[b].T >= similarity) & (ids[a, None] != ids[b])
    some = near.any(1)
    a, near = a[some], near[some]
    homes, place = np.unique(home[b], return_inverse=True)
    visits = np.array([np.isin(homes, cells[i]) for i in a], bool).reshape(len(a), len(homes))
    links = np.bincount(a, near @ copies[b], len(ids)) + np.bincount(b, copies[a] @ (near & ~visits[:, place]), len(ids))
    src, dst = spanning_links(near, ids[a], ids[b])
    some = links > 0
    return pa.table({"src": np.r_[ids[some], src], "dst": np.r_[ids[some], dst],
                     "links": np.r_[links[some].astype(np.int64), np.zeros(len(src), np.int64)]})


def _meeting_places(held: DataFrame, own_rows: int, other_rows: int) -> DataFrame:
    """Rows of each cell dealt over blocks, so that its own vectors meet all others in it.

    A place (cell, own, other) takes up to about ``own_rows`` vectors that live in the cell
    (role 0) and ``other_rows`` of all that are in it (role 1).
    """
    lives = F.col("cell") == F.col("home")
    sizes = held.groupBy("cell").agg(F.count_if(lives).alias("own_count"), F.count(F.lit(1)).alias("count"))
    own, other = (F.ceil(F.col(c) / n).cast("int") for c, n in (("own_count", own_rows), ("count", other_rows)))

    def place(role: int, mine: Column, others: Column, build) -> Column:
        dealt = F.pmod(F.xxhash64("id"), mine).cast("int")
        return F.transform(F.sequence(F.lit(0), others - 1), lambda i: F.struct(F.lit(role).alias("role"), *build(dealt, i)))

    as_own = place(0, own, other, lambda mine, i: (mine.alias("own"), i.alias("other")))
    as_other = place(1, other, own, lambda mine, i: (i.alias("own"), mine.alias("other")))
    return (held.join(sizes.where("own_count > 0 AND count > 1"), "cell")
            .withColumn("place", F.explode(F.when(lives, F.concat(as_own, as_other)).otherwise(as_other)))
            .select("cell", "id", "copies", "unit", "home", "cells", "place.*"))


def near_vector_groups(vectors: DataFrame, similarity: float = 0.95, cell_rows: int = 1000,
                       max_cells: int = 4096, sample_rows: int = 20000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    Rows are linked when their vectors have equal length and a cosine of at least ``similarity``.
    Centers come from at most ``sample_rows`` vectors, one for about ``cell_rows`` rows of a
    length. Null, zero and non-finite vectors and rows without a vec_id link with nothing. Rows
    with equal vectors are linked, repeated ids included.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    good = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
            & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    distinct = staged(rows.where(good).groupBy("embedding").agg(
        F.min("vec_id").cast("long").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    # Lengths with fewer rows than two cells hold are one cell each and need no centers.
    size = F.size("embedding")
    counts = dict(distinct.groupBy(size).count().where(F.col("count") >= 2 * cell_rows).collect())
    total = max(sum(counts.values()), 1)
    sample = (distinct.where(size.isin(list(counts)))
              .where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(min(1.0, sample_rows / total) * (1 << 20)) + 1)
              .select("embedding").limit(sample_rows).toArrow()["embedding"].to_numpy())
    lengths = np.array([len(v) for v in sample], np.int64)
    centers = {n: spherical_kmeans(_unit(np.stack(sample[lengths == n])),
                                   int(np.clip(counts[n] // cell_rows, 1, max(max_cells * counts[n] // total, 1))))
               for n in np.unique(lengths).tolist()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
            for n in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == n)))
                unit = _unit(np.stack(part["embedding"].to_numpy(zero_copy_only=False)))
                home, held = cells_of(unit, centers.get(n, np.full((1, n), n ** -0.5)), similarity)
                first = n * max_cells
                yield pa.record_batch([
                    part["id"], part["copies"], pa.array(list(unit), pa.list_(pa.float64())), pa.array(first + home),
                    pa.array([first + np.flatnonzero(h) for h in held], pa.list_(pa.int64()))],
                    names=["id", "copies", "unit", "home", "cells"])

    held = (distinct.mapInArrow(assign, "id long, copies long, unit array<double>, home long, cells array<long>")
            .withColumn("cell", F.explode("cells")))
    found = staged(_meeting_places(held, OWN_ROWS, OTHER_ROWS).groupBy("cell", "own", "other").applyInArrow(
        lambda block: _block_links(block, similarity), "src long, dst long, links long"), "vector-links")
    groups = group_roots(found.where("src != dst"))
    counts = found.where("links > 0").groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    result = (distinct.join(counts, "id", "left").join(groups, "id", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "id").alias("component_id")))
    linked = rows.where(good).join(result, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(good, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                     F.col("vec_id").cast("long").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embeddings_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings under ``root``."""
    return near_vector_groups(table(spark, root, "embeddings"))
