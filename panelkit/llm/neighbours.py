"""Approximate nearest neighbours by a few random projections and a kd-tree.

Vectors are projected onto a few Gaussian directions, where squared distances
keep their proportion times a chi-square variable.  A kd-tree hands out projected
neighbours nearest first; each is verified on the original vectors, and a
query stops once a better one is unlikely to be that far away.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.blocks import best_matches, finite

DIRECTIONS = 8  # an even number
LEAF_ROWS = 128
#: Stop when a closer vector would have shown up with this probability.
CONFIDENCE = 0.95


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function of the chi-square distribution with ``DIRECTIONS`` degrees of freedom."""
    half = np.minimum(x, 1e4) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIRECTIONS // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree: halve the widest side until a part is small."""
    leaves, parts = [], [np.arange(len(points))]
    while parts:
        part = parts.pop()
        if len(part) <= LEAF_ROWS:
            leaves.append(part)
            continue
        inside = points[part]
        side = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
        order = np.argpartition(inside[:, side], len(part) // 2)
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return leaves


def search_tree(rows: pd.DataFrame, queries: pd.DataFrame, k: int, longest: float) -> pd.DataFrame:
    """About the ``k`` largest inner products of each query, without the query's own row.

    ``longest`` is the greatest length of any vector.  With one more
    component that brings every row to that length, the largest inner
    product is the smallest distance.
    """
    ids, values = rows["id"].to_numpy(), np.stack(rows["vector"].to_list()).astype(float)
    asked, vectors = queries["id"].to_numpy(), np.stack(queries["vector"].to_list()).astype(float)
    directions = np.random.default_rng(11).normal(size=(values.shape[1] + 1, DIRECTIONS))
    rest = np.sqrt(np.maximum(longest**2 - (values**2).sum(axis=1), 0))
    points, origins = np.column_stack([values, rest]) @ directions, vectors @ directions[:-1]
    leaves = kd_leaves(points)
    low, high = (np.stack([pick(points[leaf], axis=0) for leaf in leaves]) for pick in (np.min, np.max))
    away = np.stack([(np.maximum(np.maximum(a - origins, origins - b), 0) ** 2).sum(axis=1) for a, b in zip(low, high, strict=True)], 1)
    order = np.argsort(away, axis=1)
    away = np.take_along_axis(away, order, axis=1)
    reach = (vectors**2).sum(axis=1) + longest**2  # squared distance = reach - 2 * inner product

    scores, names = np.full((len(asked), k), -np.inf), np.full((len(asked), k), -1)
    live = np.arange(len(asked))
    for step in range(len(leaves)):
        worst = np.maximum(reach[live] - 2 * scores[live].min(axis=1), 1e-12)  # infinite while fewer than k are known
        live = live[chi_square(away[live, step] / worst) < CONFIDENCE]
        for leaf in np.unique(order[live, step]):
            who, members = live[order[live, step] == leaf], leaves[leaf]
            new = vectors[who] @ values[members].T
            new[asked[who][:, None] == ids[members][None, :]] = -np.inf
            both = np.concatenate([scores[who], new], axis=1)
            named = np.concatenate([names[who], np.broadcast_to(ids[members], new.shape)], axis=1)
            top = np.lexsort((named, -both), axis=1)[:, :k]  # of equal products the smaller id
            scores[who], names[who] = np.take_along_axis(both, top, 1), np.take_along_axis(named, top, 1)
    found = pd.DataFrame({"query_id": np.repeat(asked, k), "vec_id": names.ravel(), "score": scores.ravel()})
    return found[found["score"] > -np.inf]


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the ``k`` largest inner products of each query with all other rows.

    Every row is indexed.  Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without an id.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asked"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    rows = rows.where(F.col("id").isNotNull() & finite("vector")).where(square > 0)
    longest = math.sqrt(rows.agg(F.max(square)).first()[0] or 0)
    return best_matches(rows.where("asked"), rows, lambda a, b: search_tree(a, b, k, longest), k, "double")
