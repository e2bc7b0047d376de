"""Clustering of vectors around centroids, with exact integer results.

Each vector's distances to a few pivots are worked out once.  The pivots form
a simplex, and the distances place the vector as the apex of a larger one
(n-simplex projection).  The distance of two apexes is at most the distance of the
vectors; with one apex mirrored to the other side of the base it is at least
that.  So most centroids are ruled out by a few numbers, and only the rest are compared
component by component, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.blocks import finite
from panelkit.sources.workspace import ensure_checkpoint_dir

ROWS_AT_ONCE = 2048


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``left`` to all rows of ``right``, as floats."""
    left, right = left.astype(float), right.astype(float)
    return np.maximum((left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0)


class Simplex:
    """A base of up to ``size`` pivots, chosen among ``points`` so that each lies far from the span of those before."""

    def __init__(self, points: np.ndarray, size: int) -> None:
        between = squared_distances(points, points)
        chosen, height = [0], between[0].copy()
        coordinates = np.zeros((len(points), 0))
        while len(chosen) < min(size, len(points)):
            far = int(np.argmax(height))
            if height[far] <= 1e-6 * between.max():
                break  # all others lie in the span of the chosen ones
            inner = (between[0] + between[0, far] - between[far]) / 2 - coordinates @ coordinates[far]
            coordinates = np.column_stack([coordinates, inner / np.sqrt(height[far])])
            height = between[0] - (coordinates**2).sum(axis=1)
            chosen.append(far)
        self.pivots = points[chosen]
        self.sides = between[0, chosen[1:]]
        self.solve = np.linalg.inv(coordinates[chosen[1:]]).T

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates from squared distances to the pivots; the last one is the height above the base."""
        base = (distances[:, :1] + self.sides - distances[:, 1:]) / 2 @ self.solve
        height = np.sqrt(np.maximum(distances[:, 0] - (base**2).sum(axis=1), 0))
        return np.column_stack([base, height])


def bounds(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distances between two sets of vectors, from their apexes."""
    flat = squared_distances(left[:, :-1], right[:, :-1])
    near, far = np.subtract.outer(left[:, -1], right[:, -1]), np.add.outer(left[:, -1], right[:, -1])
    return flat + near**2, flat + far**2


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid; of equally near ones the first."""
    numbers, distances = np.empty(len(vectors), np.int32), np.empty(len(vectors), np.int64)
    tops = simplex.apexes(squared_distances(centroids, simplex.pivots))
    for first in range(0, len(vectors), ROWS_AT_ONCE):
        part = slice(first, first + ROWS_AT_ONCE)
        lower, upper = bounds(apexes[part], tops)
        slack = 1e-6 * (1 + upper.max(axis=1, keepdims=True))  # far above the rounding of the bounds
        row, column = np.nonzero(lower <= upper.min(axis=1, keepdims=True) + slack)
        away = vectors[part][row] - centroids[column]
        exact = np.full(lower.shape, np.iinfo(np.int64).max)
        exact[row, column] = np.einsum("ij,ij->i", away, away)
        numbers[part], distances[part] = exact.argmin(axis=1), exact.min(axis=1)
    return numbers, distances


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    components: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    seed: int = 2,
    pivots: int = 16,
) -> DataFrame:
    """``(id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every vector.

    Components are first turned into ``floor(scale * x)``.  The first centroids are the
    vectors whose ``seed:id`` has the smallest SHA-256.  In each round every
    vector joins its nearest centroid (squared distance; of equal ones the
    first), and centroids move to the rounded-down mean of their vectors.
    Results are exact as long as squared distances and sums stay below 2**63.

    Vectors that are null, hold a null or non-finite component or don't have exactly
    ``components`` of them take no part, nor do rows without an id.  Repeated
    rows count each time.  With fewer vectors than ``clusters``, each starts a cluster.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kind = vectors.schema[id_col].dataType.simpleString()
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & finite("vector") & (F.size("vector") == components)).withColumn("vector", whole)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([r.vector for r in rows.orderBy(order, "id", "vector").limit(clusters).collect()], np.int64).reshape(-1, components)
    simplex = Simplex(centroids, pivots) if len(centroids) else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            apexes = simplex.apexes(squared_distances(_matrix(batch["vector"], np.int64), simplex.pivots))
            yield batch.append_column("apex", pa.array(list(apexes), pa.list_(pa.float64())))

    placed = rows.mapInArrow(place, f"id {kind}, vector array<long>, apex array<double>").checkpoint()

    def found(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = _matrix(batch["vector"], np.int64)
        return values, *nearest(values, _matrix(batch["apex"], float), centres, simplex)

    def moved(centres: np.ndarray) -> np.ndarray:
        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(len(centres), np.int64), np.zeros(centres.shape, np.int64)
            for batch in filter(len, batches):
                values, numbers, _ = found(batch, centres)
                count += np.bincount(numbers, minlength=len(centres))
                np.add.at(total, numbers, values)
            used = np.flatnonzero(count)
            columns = [pa.array(used, pa.int32()), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

        # One row per cluster and task, then one per cluster.
        sums = placed.mapInArrow(totals, "cluster int, n long, total array<long>").groupBy("cluster")
        sums = sums.agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(components)]).alias("total"))
        after = centres.copy()
        for r in sums.collect():
            after[r.cluster] = np.array(r.total) // r.n
        return after

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, numbers, distances = found(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(numbers), pa.array(distances)], ["id", "cluster", "distance"])

    assigned = placed.mapInArrow(assign, f"id {kind}, cluster int, distance long").checkpoint()
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    joined = assigned.join(F.broadcast(facts), "cluster")  # one row per cluster
    return joined.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
