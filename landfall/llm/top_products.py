"""Exact search for the vectors with the greatest inner products, through a table of pivot distances.

With one more coordinate, chosen so that all candidates are equally long, a greater inner
product with a query is a smaller distance from it. The distances of query and candidate to one
pivot differ by no more than the distance between the two. So the greatest difference over all pivots bounds a
candidate's inner product from above. Candidates with the highest bounds are evaluated first, and
then those that can still enter the result by their bound: nothing is missed.

Each candidate lives in the cell of its nearest pivot; small cells are joined and large ones split.
A query visits the cells whose bound beats the products that it has with a sample of the
candidates. Queries stream past a block's candidates, so only those are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import table

PIVOTS, SAMPLE_ROWS = 32, 4096
FEWEST_ROWS, MOST_ROWS, BLOCKS = 1 << 12, 1 << 16, 32    # candidates in one place; places wanted
FIRST_EVALUATED, TOGETHER = 512, 64         # candidates, queries
EXACT = 2.0 ** 52           # sums of whole doubles up to here are exact


class Pivots:
    """Distances to pivots in the space where all candidates have length ``radius``."""

    def __init__(self, sample: list[np.ndarray], radius: float, count: int = PIVOTS) -> None:
        width = max((len(v) for v in sample), default=1)
        self.vectors, self.radius = np.zeros((1, width)), radius
        padded = np.zeros((len(sample), width))
        for row, vector in zip(padded, sample):
            row[:len(vector)] = vector
        nearest = self.distances(padded)[:, 0]
        while len(self.vectors) < count and nearest.max(initial=0) > 0:
            self.vectors = np.r_[self.vectors, padded[[nearest.argmax()]]]
            nearest = self.distances(padded).min(1)

    def _height(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.radius ** 2 - (vectors ** 2).sum(1), 0))

    def distances(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """[vectors, pivots] distances. Queries have no height; vectors may be shorter or longer than the pivots."""
        width = min(vectors.shape[1], self.vectors.shape[1])
        products = vectors[:, :width] @ self.vectors[:, :width].T
        if query:
            squared = (vectors ** 2).sum(1)[:, None] + self.radius ** 2 - 2 * products
        else:
            squared = 2 * (self.radius ** 2 - products - np.outer(self._height(vectors), self._height(self.vectors)))
        return np.sqrt(np.maximum(squared, 0))

    def greatest_product(self, query: np.ndarray, difference: np.ndarray) -> np.ndarray:
        """Bound on the inner product with candidates at least ``difference`` away, rounding allowed for."""
        total = (query ** 2).sum(-1) + self.radius ** 2
        return (total * (1 + 1e-5) - difference ** 2) / 2


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) of the vectors of each length, as doubles."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield rows, flat.reshape(len(rows), size)


def _best(ids: np.ndarray, products: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest products of different ids, ties to the smaller id."""
    order = np.lexsort((ids, -products))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:k]]


def search(queries: np.ndarray, own: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
           distances: np.ndarray, pivots: Pivots, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, products) of the up to ``k`` candidates with the greatest products for each query, none below ``least``.

    ``distances`` holds a row per pivot, of all candidates. The candidates with the highest bounds
    come first. Of the others, only those are evaluated whose bound reaches the ``k`` best of these; where
    they are many, for all queries in one matrix product.
    """
    away = pivots.distances(queries.astype(np.float64), query=True).astype(np.float32)
    left = np.zeros((len(queries), len(ids)), bool)
    least = least.copy()
    for i, query in enumerate(queries):
        gap = np.zeros(len(ids), np.float32)
        for distance, known in zip(away[i], distances):
            np.maximum(gap, np.abs(known - distance), out=gap)
        bounds = pivots.greatest_product(query.astype(np.float64), gap)
        bounds[ids == own[i]] = -np.inf
        first = np.argpartition(gap, FIRST_EVALUATED)[:FIRST_EVALUATED] if len(ids) > FIRST_EVALUATED else np.arange(len(ids))
        first = first[ids[first] != own[i]]
        products = (vectors[first] @ query).astype(np.int64)
        best = _best(ids[first], products, k)
        if len(best) == k:
            least[i] = max(least[i], products[best[-1]])
        left[i] = bounds >= least[i]
    many = left.sum(1) > len(ids) // 16
    together = dict(zip(np.flatnonzero(many).tolist(), queries[many] @ vectors.T))
    for i, query in enumerate(queries):
        some = np.flatnonzero(left[i])
        products = (together[i][some] if many[i] else vectors[some] @ query).astype(np.int64)
        some, products = some[products >= least[i]], products[products >= least[i]]
        best = _best(ids[some], products, k)
        yield ids[some[best]], products[best]


def greatest_products(vectors: DataFrame, queries: Column, k: int = 20, pivot_count: int = PIVOTS,
                      sample_rows: int = SAMPLE_ROWS, block_rows: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the ``k`` vectors with the greatest inner products.

    ``vectors`` has vec_id and vector, an array of whole numbers whose inner products fit a long.
    Rows for which ``queries`` holds are looked up among all rows but those of their own id, all
    if there are fewer than ``k``; ties go to the smaller vec_id. Only vectors of equal length
    are compared. Rows that share an id count as one, by the best product any of them has. Null
    ids, null vectors and vectors that hold a null take no part; an empty table gives no rows.

    Pivots, and a first bound for each query, come from at most ``sample_rows`` vectors. About
    ``block_rows`` candidates are held in one place.
    """
    rows = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"),
                           F.coalesce(queries, F.lit(False)).alias("asked"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, longest = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(squared), F.lit(0.0))).first()
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, sample_rows / max(total, 1)) * (1 << 30)) + 1
    sample = rows.where(part).select("id", "vector").limit(sample_rows).toArrow().combine_chunks()
    sample_ids = sample["id"].to_numpy()
    kind = np.float64 if longest < EXACT else np.int64
    pivots = Pivots([np.asarray(v, np.float64) for v in sample["vector"].to_numpy()], longest ** 0.5, pivot_count)
    samples = {m.shape[1]: (sample_ids[r], m.astype(kind)) for c in sample["vector"].chunks for r, m in _by_length(c)}

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in _by_length(batch["vector"]):
                away = pivots.distances(matrix.astype(np.float64))
                home = away.argmin(1)
                for cell in np.unique(home).tolist():
                    held = away[home == cell]
                    yield pa.record_batch([pa.array([cell] * away.shape[1], pa.int32()), pa.array(np.arange(away.shape[1])),
                                           pa.array(held.min(0)), pa.array(held.max(0)), pa.array([len(held)] * away.shape[1])],
                                          names=["cell", "pivot", "low", "high", "count"])

    # One row per pair of pivots at most.
    cells = (rows.select("vector").mapInArrow(spans, "cell int, pivot long, low double, high double, count long")
             .groupBy("cell", "pivot").agg(F.min("low"), F.max("high"), F.sum("count")).collect())
    low, high = (np.full((len(pivots.vectors),) * 2, fill) for fill in (np.inf, -np.inf))
    counts = np.zeros(len(pivots.vectors), np.int64)
    for cell, pivot, least, most, count in cells:
        low[cell, pivot], high[cell, pivot], counts[cell] = least, most, count
    # Small cells share a group; a group with too many candidates is dealt over blocks.
    block_rows = block_rows or min(max(total // BLOCKS, FEWEST_ROWS), MOST_ROWS)
    group_of = np.unique((np.cumsum(counts) - counts) // block_rows, return_inverse=True)[1].astype(np.int32)
    blocks = np.ceil(np.bincount(group_of, counts) / block_rows).astype(np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = np.zeros(len(batch), np.int32)
            for at, matrix in _by_length(batch["vector"]):
                groups[at] = group_of[pivots.distances(matrix.astype(np.float64)).argmin(1)]
            yield pa.record_batch([batch["id"], batch["vector"], pa.array(groups)], names=["id", "vector", "group"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            least, groups = np.full(len(batch), np.iinfo(np.int64).min), [[]] * len(batch)
            for at, matrix in _by_length(batch["vector"]):
                known, others = samples.get(matrix.shape[1], (np.zeros(0, np.int64), np.zeros((0, matrix.shape[1]), kind)))
                products = (matrix.astype(kind) @ others.T).astype(np.int64)
                doubles = matrix.astype(np.float64)
                away = pivots.distances(doubles, query=True)
                for i, row in enumerate(at):
                    allowed = np.flatnonzero(known != ids[row])
                    best = allowed[_best(known[allowed], products[i, allowed], k)]
                    if len(best) == k:
                        least[row] = products[i, best[-1]]
                    gap = np.maximum(np.maximum(away[i] - high, low - away[i]).max(1), 0)
                    reached = pivots.greatest_product(doubles[i], np.where(counts > 0, gap, 0)) >= least[row]
                    groups[row] = np.unique(group_of[reached & (counts > 0)])
            yield pa.record_batch([batch["id"], batch["vector"], pa.array(least), pa.array(groups, pa.list_(pa.int32()))],
                                  names=["id", "vector", "least", "groups"])

    dealt = F.element_at(F.lit(blocks.tolist()), F.col("group") + 1)
    candidates = (rows.mapInArrow(place, "id long, vector array<long>, group int")
                  .withColumn("block", F.pmod(F.xxhash64("id"), dealt).cast("int")).withColumn("least", F.lit(None).cast("long")))
    asked = (rows.where("asked").mapInArrow(visits, "id long, vector array<long>, least long, groups array<int>")
             .select("id", "vector", "least", F.explode("groups").alias("group"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), (dealt - 1).cast("int")))))
    met = (candidates.unionByName(asked).repartition("group", "block")
           .sortWithinPartitions("group", "block", F.col("least").isNotNull()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting, held = None, [], None
        for batch in batches:
            keys = np.c_[batch["group"].to_numpy(), batch["block"].to_numpy(), batch["least"].is_valid().to_numpy(zero_copy_only=False)]
            starts = np.flatnonzero(np.r_[True, (np.diff(keys, axis=0) != 0).any(1)])
            for a, b in zip(starts, np.r_[starts[1:], len(batch)]):
                *place, query = keys[a].tolist()
                part = batch.slice(a, b - a)
                if place != here:
                    here, waiting, held = place, [], None
                if not query:
                    waiting.append(part)
                    continue
                if held is None:
                    merged = pa.Table.from_batches(waiting).combine_chunks() if waiting else part.slice(0, 0)
                    waiting, held, ids = [], {}, merged["id"].to_numpy()
                    column = merged["vector"]
                    for at, matrix in _by_length(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column):
                        held[matrix.shape[1]] = ids[at], matrix.astype(kind), np.ascontiguousarray(
                            pivots.distances(matrix.astype(np.float64)).T, np.float32)
                asking, bound, found = part["id"].to_numpy(), part["least"].to_numpy(), []
                for at, matrix in _by_length(part["vector"]):
                    for i in range(0, len(at) if matrix.shape[1] in held else 0, TOGETHER):
                        some = at[i:i + TOGETHER]
                        found += [(query, *best) for query, best in zip(asking[some], search(
                            matrix[i:i + TOGETHER].astype(kind), asking[some], bound[some], *held[matrix.shape[1]], pivots, k))]
                if found:
                    yield pa.record_batch([pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found])),
                                           pa.array(np.concatenate([f[1] for f in found])),
                                           pa.array(np.concatenate([f[2] for f in found]))],
                                          names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(compare, "query_id long, vec_id long, score long")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def in_steps(vectors: DataFrame, steps: int = 64) -> DataFrame:
    """(vec_id, vector) of the rows of ``vectors`` (vec_id, embedding), components rounded down to 1/``steps`` and counted in them.

    Null where the embedding is null or holds a null or non-finite component.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.when(finite, F.transform(values, lambda x: F.floor(x * steps))).alias("vector"))


def embeddings_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 greatest products of every twentieth embedding under ``root`` with all others."""
    return greatest_products(in_steps(table(spark, root, "embeddings")), F.col("vec_id") % 20 == 0)
