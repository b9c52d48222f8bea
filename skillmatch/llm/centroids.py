"""Cluster vectors around centroids, in whole numbers, comparing each vector with few centroids.

The vectors are rotated to their principal axes. Of each one, the leading rotated coordinates
and the length of the rest are stored. For a vector x and a centroid c,

    |x - c|^2 >= |lead(x) - lead(c)|^2 + (rest(x) - rest(c))^2,

so a centroid whose bound is above the distance to the best one found needs no comparison; the
others are compared exactly. Each round is one pass over the stored vectors that returns
only sums per centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_package
from .storage import Scratch, saved
from .vectors import matrix, usable, whole_numbers

# Rotated coordinates stored of each vector.
LEADING = 12


class Centroids:
    """Centroids with the rotation that bounds their distances."""

    def __init__(self, points: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> None:
        self.points, self.mean, self.axes = points.astype(np.int64), mean, axes
        self.lead, self.rest = self.rotated(self.points)

    def moved(self, points: np.ndarray) -> Centroids:
        return Centroids(points, self.mean, self.axes)

    def rotated(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates on the principal axes, and the length of what they leave out."""
        centred = vectors - self.mean
        lead = centred @ self.axes
        return lead, np.sqrt(np.maximum((centred ** 2).sum(1) - (lead ** 2).sum(1), 0))

    def nearest(self, vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Each vector's nearest centroid, the smaller number on ties, its squared distance, and the comparisons made."""
        bounds = ((lead ** 2).sum(1)[:, None] + (self.lead ** 2).sum(1) - 2 * lead @ self.lead.T
                  + (rest[:, None] - self.rest) ** 2)
        # Rounding errors of the bounds are far below this share of the lengths involved.
        bounds -= 1e-9 * (1 + (lead ** 2).sum(1) + rest ** 2)[:, None] + 1e-9 * ((self.lead ** 2).sum(1) + self.rest ** 2)
        best = bounds.argmin(1)
        distance = ((vectors - self.points[best]) ** 2).sum(1)
        compared = len(vectors)
        for k, point in enumerate(self.points):
            rows = np.flatnonzero((bounds[:, k] <= distance) & (best != k))
            exact = ((vectors[rows] - point) ** 2).sum(1)
            closer = (exact < distance[rows]) | ((exact == distance[rows]) & (k < best[rows]))
            best[rows[closer]], distance[rows[closer]] = k, exact[closer]
            compared += len(rows)
        return best, distance, compared


def first_centroids(vectors: DataFrame, count: int, seed: int, id_col: str) -> np.ndarray:
    """The ``count`` vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    rows = vectors.select("_vector", key.alias("_key")).orderBy(F.asc_nulls_last("_key"), "_vector").limit(count).collect()
    return np.array([row["_vector"] for row in rows], np.int64)


def principal_axes(vectors: DataFrame, size: int, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and leading principal axes of all vectors."""
    mean = vectors.agg(F.array(*[F.avg(F.col("_vector")[i]) for i in range(size)])).first()[0]
    model = PCA(k=min(leading, size), inputCol="_dense", outputCol="_rotated").fit(
        vectors.select(array_to_vector(F.col("_vector").cast("array<double>")).alias("_dense")))
    return np.array(mean), model.pc.toArray()


def _stored(batches: Iterator[pa.RecordBatch], origin: Centroids) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lead, rest = origin.rotated(matrix(batch.column("_vector")))
        offsets = np.arange(len(rest) + 1, dtype=np.int32) * lead.shape[1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.ListArray.from_arrays(offsets, lead.ravel()), pa.array(rest)], [*batch.schema.names, "_lead", "_rest"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[tuple]:
    for batch in batches:
        if batch.num_rows:
            vectors = matrix(batch.column("_vector")).astype(np.int64)
            yield (batch, vectors, *centroids.nearest(vectors, matrix(batch.column("_lead")), batch.column("_rest").to_numpy())[:2])


def _moved(stored: DataFrame, centroids: Centroids) -> Centroids:
    """Every centroid at the floor of its vectors' mean; one without vectors stays."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for _, vectors, best, _ in _assigned(batches, centroids):
            for k in np.unique(best).tolist():
                rows = vectors[best == k]
                totals[k] = totals.get(k, 0) + np.append(rows.sum(0), len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.list_(pa.int64()))],
                                         ["cluster", "totals"])

    parts = stored.mapInArrow(sums, "cluster int, totals array<long>").select("cluster", F.posexplode("totals"))
    points = centroids.points.copy()
    found: dict[int, dict[int, int]] = {}
    for row in parts.groupBy("cluster", "pos").agg(F.sum("col").alias("total")).collect():
        found.setdefault(row["cluster"], {})[row["pos"]] = row["total"]
    for k, totals in found.items():
        points[k] = [totals[i] // totals[points.shape[1]] for i in range(points.shape[1])]
    return centroids.moved(points)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
                    leading: int = LEADING, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids, moved ``rounds`` times.

    Vectors without exactly ``size`` finite components are left out. Components count as
    ``floor(scale * x)``. Repeated rows count each; a row without id takes part, but starts
    a centroid only after those with ids. With fewer vectors than ``clusters`` there are as many
    centroids as vectors, and an empty table gives no rows. Returned: the id, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster
    and over all), ``centroid_sha256`` (of the final centroid's components, comma-joined).
    """
    ship_package()
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    kept = (vectors.filter(usable(F.col(vector_col)) & (F.size(vector_col) == size))
            .select(F.col(id_col), whole_numbers(F.col(vector_col), scale).alias("_vector")))
    starts = first_centroids(kept, clusters, seed, id_col)
    result = f"`{id_col}` {kept.schema[id_col].dataType.simpleString()}, cluster int, distance long"
    if not len(starts):
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid_sha256 string")
    # One vector has no axes of its own; any will do.
    mean, axes = principal_axes(kept, size, leading) if len(starts) > 1 else (np.zeros(size), np.eye(size)[:, :leading])
    centroids = Centroids(starts, mean, axes)
    origin = centroids
    fields = f"`{id_col}` {kept.schema[id_col].dataType.simpleString()}, _vector array<int>, _lead array<double>, _rest double"
    stored = scratch.saved(kept.mapInArrow(lambda batches: _stored(batches, origin), fields), "rotated-vectors")
    for _ in range(rounds):
        centroids = _moved(stored, centroids)
    final = centroids

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, best, distance in _assigned(batches, final):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.int32()), pa.array(distance, pa.int64())],
                                             [id_col, "cluster", "distance"])

    assigned = saved(stored.mapInArrow(assign, result), "assigned-vectors")
    scratch.clear()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in final.points.tolist()]
    summary = spark.createDataFrame([(k, total, sum(inertia.values()), digests[k]) for k, total in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row a cluster.
    return assigned.join(F.broadcast(summary), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia",
                                                                 "centroid_sha256")
