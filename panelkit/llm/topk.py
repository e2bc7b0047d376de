"""Exact search for the highest inner products of integer vectors, reading sorted lists only.

Each component is a list of the vectors sorted by that component.  A query
reads all lists from its better end, in step.  What has been read
bounds every vector's score from below and above, and reading stops when so few vectors can
still be among the best that their scores are simply worked out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.blocks import best_matches, finite

QUERIES_AT_ONCE = 256


def bounds(rows: np.ndarray, lists: np.ndarray, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all scores after reading ``depth`` entries of every list.

    ``lists`` holds the sorted components.  A component that hasn't been read
    lies between the last one read and the far end of its list.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)  # read from the high end, or from the low end
    high, low = lists[len(lists) - depth], lists[depth - 1]
    upper = up @ np.maximum(rows, high).T + down @ np.minimum(rows, low).T
    lower = up @ np.where(rows >= high, rows, lists[0]).T + down @ np.where(rows <= low, rows, lists[-1]).T
    return lower, upper


def search_lists(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query, without the query's own row; ties to the smaller id."""
    ids, values = rows["id"].to_numpy(), np.stack(rows["vector"].to_list()).astype(float)
    lists = np.sort(values, axis=0)
    found = []
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        part = queries.iloc[first : first + QUERIES_AT_ONCE]
        asked, vectors = part["id"].to_numpy(), np.stack(part["vector"].to_list()).astype(float)
        left, depth = np.arange(len(part)), 0
        while len(left):
            depth += -(-(len(ids) - depth) // 2)  # half of what hasn't been read
            lower, upper = bounds(values, lists, vectors[left], depth)
            own = asked[left][:, None] == ids[None, :]
            lower[own] = upper[own] = -np.inf
            place = max(0, len(ids) - k)
            least = np.partition(lower, place, axis=1)[:, place]
            possible = (upper >= least[:, None]) & ~own
            done = (possible.sum(axis=1) <= 16 * k) | (depth == len(ids))
            query, row = np.nonzero(possible[done])
            query = left[done][query]
            found.append((asked[query], ids[row], np.einsum("ij,ij->i", vectors[query], values[row])))
            left = left[~done]
    query_id, vec_id, score = (np.concatenate(x) for x in zip(*found, strict=True))
    best = pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score.astype(np.int64)})
    return best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def exact_top_k(vectors: DataFrame, is_query: F.Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query with all other rows.

    Components are first turned into ``floor(scale * x)``.  Scores are exact
    below 2**53.  Vectors that are null or hold a null or non-finite component
    take no part, nor do rows without an id.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & finite("vector")).withColumn("vector", whole)
    return best_matches(rows.where("asked"), rows, lambda a, b: search_lists(a, b, k), k, "long")
