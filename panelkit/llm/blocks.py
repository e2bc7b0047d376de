"""Comparing a set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """The vector isn't null or empty, and all its components are finite numbers."""
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(good, F.lit(False)) & (F.size(vector) > 0)


def best_matches(
    queries: DataFrame,
    rows: DataFrame,
    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    k: int,
    score_type: str,
    block_rows: int = 4096,
    block_queries: int = 4096,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best rows, ties to the smaller id.

    Both sides have ``id`` (a long) and ``vector``.  They are dealt into
    blocks by hash, and ``search(rows, queries)`` gets one block of each side
    at a time and returns ``query_id, vec_id, score``, the best ``k`` of that
    block for each query.  Only vectors of equal length meet.
    """

    def blocks(frame: DataFrame, size: int) -> int:
        return max(1, -(-frame.count() // size))

    n_rows, n_queries = blocks(rows, block_rows), blocks(queries, block_queries)

    def dealt(frame: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id", F.lit(own)), F.lit(n_own)).cast("int").alias(own)  # the type of the other side's numbers
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        return frame.select("id", "vector", F.size("vector").alias("size"), part, every)

    keys = ["size", "row_block", "query_block"]
    left = dealt(rows, "row_block", n_rows, "query_block", n_queries).groupBy(*keys)
    right = dealt(queries, "query_block", n_queries, "row_block", n_rows).groupBy(*keys)

    def compare(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if len(some) and len(asked):
            return search(some.drop_duplicates("id"), asked.drop_duplicates("id"))
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = left.cogroup(right).applyInPandas(compare, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
