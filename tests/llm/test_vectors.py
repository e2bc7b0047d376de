"""Vector searches against brute force."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.llm import jobs, neighbours, topk
from panelkit.llm.blocks import best_matches


def _vectors(spark, tables):
    rows = {r.vec_id: r.embedding for r in jobs.read(spark, tables, "embeddings").collect()}
    return np.array(list(rows)), np.array(list(rows.values()), float)


def _best(ids, values, query, k):
    scores = values @ values[ids == query][0]
    order = np.lexsort((ids, -scores))
    return [(int(ids[i]), scores[i]) for i in order if ids[i] != query][:k]


def test_top_inner_products_equal_brute_force(spark, tables):
    ids, values = _vectors(spark, tables)
    found = jobs.top_inner_products(spark, tables).toPandas()
    whole = np.floor(256 * values)
    expected = [(q, rank, i, s) for q in ids[ids % 50 == 0] for rank, (i, s) in enumerate(_best(ids, whole, q, 5), 1)]
    assert sorted(found.itertuples(index=False, name=None)) == sorted(expected)


def test_bounds_hold_at_every_depth():
    rng = np.random.default_rng(2)
    rows, queries = rng.integers(-9, 9, (40, 5)).astype(float), rng.integers(-9, 9, (7, 5)).astype(float)
    for depth in range(1, 41):
        lower, upper = topk.bounds(rows, np.sort(rows, axis=0), queries, depth)
        assert (lower <= queries @ rows.T).all() and (queries @ rows.T <= upper).all()
    assert (lower == upper).all()


def test_neighbours_are_mostly_the_nearest(spark, tables):
    ids, values = _vectors(spark, tables)
    found = jobs.similar_vectors(spark, tables).toPandas()
    hits = total = 0
    for query, rows in found.groupby("query_id"):
        expected = _best(ids, values, query, 20)
        assert rows.sort_values("rank").score.is_monotonic_decreasing
        hits, total = hits + len({i for i, _ in expected} & set(rows.vec_id)), total + len(expected)
    assert total == 20 * (ids % 20 == 0).sum()
    assert hits / total >= 0.9


def test_chi_square_is_the_distribution_function():
    draws = (np.random.default_rng(1).normal(size=(200_000, neighbours.DIRECTIONS)) ** 2).sum(axis=1)
    for x in (2.0, 8.0, 15.5):
        assert neighbours.chi_square(np.array([x]))[0] == pytest.approx((draws <= x).mean(), abs=0.005)


@pytest.mark.parametrize("search", [topk.exact_top_k, neighbours.nearest_neighbours])
def test_odd_vectors(spark, search):
    rows = [
        (0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [1.0, None]), (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]), (7, []), (None, [1.0, 0.0]), (8, [1.0, 2.0, 3.0]),
    ]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, score int")
    found = search(vectors, F.col("vec_id") % 2 == 0, 3).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 1), (0, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert search(vectors.limit(0), F.col("vec_id") % 2 == 0, 3).count() == 0


def test_many_blocks_give_the_result_of_one(spark, tables):
    """Blocks of both sides must meet however many partitions they are spread over."""
    rows = jobs.read(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    whole = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256)))
    queries = whole.where("id % 10 = 0")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [
            sorted(map(tuple, best_matches(queries, whole, lambda a, b: topk.search_lists(a, b, 5), 5, "long", size, size).collect()))
            for size in (10_000, 40)
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found[0]) == 5 * queries.count()
    assert found[0] == found[1]


def test_of_equally_near_vectors_the_smaller_ids_count():
    rows = pd.DataFrame({"id": np.random.default_rng(3).permutation(600), "vector": [[1.0, 2.0]] * 600})
    found = neighbours.search_tree(rows, rows[rows["id"] == 3], 5, math.sqrt(5))
    assert sorted(found["vec_id"]) == [0, 1, 2, 4, 5]
