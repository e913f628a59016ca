"""Greatest inner products against all products, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm.top_products import greatest_products, in_steps

VECTORS = "vec_id long, vector array<long>, group int, rank string"


def expected(rows, asked, k):
    best = {}
    for query, vector in rows:
        for other, candidate in rows if query is not None and asked(query) and vector is not None else []:
            if None not in (other, candidate) and other != query and len(candidate) == len(vector) and None not in (*vector, *candidate):
                product = sum(a * b for a, b in zip(vector, candidate))
                held = best.setdefault(query, {})
                held[other] = max(product, held.get(other, product))
    return sorted((query, rank + 1, other, product) for query, products in best.items()
                  for rank, (other, product) in enumerate(sorted(products.items(), key=lambda p: (-p[1], p[0]))[:k]))


@pytest.mark.parametrize("spread, settings", [(3, {}), (60, {"block_rows": 50}), (60, {"sample_rows": 10, "pivot_count": 3})])
def test_results_equal_all_products(spark, spread, settings):
    rng = np.random.default_rng(spread)
    centers = rng.integers(-spread, spread, (5, 8))
    rows = [(i, (centers[i % 5] + rng.integers(-2, 3, 8)).tolist()) for i in range(400)]
    rows += [(3, rows[3][1]), (20, rows[7][1]), (None, rows[1][1]), (500, None), (520, [None] * 8), (540, [1, 2]), (541, [3, 4]),
             (560, []), (580, [0] * 8)]
    found = greatest_products(spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS), F.col("vec_id") % 20 == 0, 7, **settings)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda q: q % 20 == 0, 7)


def test_products_beyond_exact_doubles(spark):
    rows = [(i, [2 ** 30 + i, 2 ** 30 - 1]) for i in range(6)]
    found = greatest_products(spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS), F.lit(True), 3)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda q: True, 3)


def test_empty_table_gives_no_rows(spark):
    assert greatest_products(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_components_are_rounded_down_and_bad_vectors_left_out(spark):
    rows = [(1, [0.5, -0.01]), (2, [float("nan"), 0.0]), (3, [None, 0.1]), (4, None), (5, [float("inf"), 0.0])]
    found = in_steps(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    assert [r["vector"] for r in found] == [[32, -1], None, None, None, None]
