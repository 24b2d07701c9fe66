"""Exact k-means of integer vectors, with centroids filtered by cached distances to a few pivots.

Every component x becomes the integer floor(SCALE * x), so distances, means and ties are exact and a
rerun gives the same clusters on any cluster. A few pivots span a simplex. From its distances to the
pivots, which are computed once and stored, a vector gets an *apex*: coordinates along the simplex and
a height above it. Two apexes bound the true distance from below (heights on the same side) and from
above (on opposite sides). A centroid whose lower bound exceeds another one's upper bound can't be the
nearest; only the rest are compared in integers.

A vector counts if it has exactly DIMENSIONS components, none null or non-finite; others give no row.
Components are held to +-LARGEST (x beyond about a million), so that squared distances fit in 64 bits.
Repeated rows count each, a null id sorts as an empty text, and fewer vectors than CLUSTERS give fewer
centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.blocks import store

DIMENSIONS = 64
SCALE = 64.0
CLUSTERS = 16
ROUNDS = 3
#: Most pivots; each adds one number to a stored vector.
PIVOTS = 8
LARGEST = 1 << 26
#: Allowance for rounding when bounds are compared, as a share of the squared lengths involved.
SLACK = 1e-6
#: Vectors handled at a time.
ROWS = 4096

_IS_WHOLE = (f"size(embedding) = {DIMENSIONS} and "
             "forall(embedding, x -> x is not null and abs(cast(x as double)) < double('infinity'))")
_POINTS_DDL = "vec_id long, point array<int>, apex array<double>"


def integers(components: np.ndarray) -> np.ndarray:
    """The integer components of vectors."""
    return np.clip(np.floor(SCALE * components.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


@dataclass(frozen=True)
class Simplex:
    """Pivots, and the coordinates of all but the first in the space that they span (a triangle matrix)."""

    pivots: np.ndarray
    corners: np.ndarray

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates along the simplex, then the height above it, from distances to the pivots alone."""
        squares = np.stack([squared_distances(points, p) for p in self.pivots], axis=1).astype(np.float64)
        lengths = np.einsum("ij,ij->i", self.corners, self.corners)
        along = (squares[:, :1] + lengths - squares[:, 1:]) / 2
        along = np.linalg.solve(self.corners, along.T).T if len(self.corners) else along
        height = np.sqrt(np.maximum(squares[:, 0] - np.einsum("ij,ij->i", along, along), 0))
        return np.column_stack([along, height])


def simplex_of(points: np.ndarray) -> Simplex:
    """A simplex of up to PIVOTS of the given points; those nearly in the span of earlier ones are left out."""
    found = Simplex(points[:1], np.zeros((0, 0)))
    for point in points[1:]:
        if len(found.pivots) == PIVOTS:
            break
        apex = found.apexes(point[None])[0]
        if apex[-1] ** 2 > 0.01 * (apex @ apex):
            size = len(found.corners)
            corners = np.zeros((size + 1, size + 1))
            corners[:size, :size], corners[size] = found.corners, apex
            found = Simplex(np.vstack([found.pivots, point]), corners)
    return found


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid (ties: the smaller number) and the squared distance to it."""
    corners = simplex.apexes(centroids)
    along = np.zeros((len(points), len(centroids)))
    for place in range(apexes.shape[1] - 1):
        along += (apexes[:, place, None] - corners[:, place]) ** 2
    lower = along + (apexes[:, -1:] - corners[:, -1]) ** 2
    upper = along + (apexes[:, -1:] + corners[:, -1]) ** 2
    slack = SLACK * (np.einsum("ij,ij->i", apexes, apexes) + np.einsum("ij,ij->i", corners, corners).max()) + 1
    possible = lower <= (upper.min(axis=1) + slack)[:, None]
    cluster, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        squares = squared_distances(points[rows], centroid)
        closer = squares < least[rows]
        cluster[rows[closer]], least[rows[closer]] = number, squares[closer]
    return cluster, least


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _located(batches: Iterator[pa.RecordBatch], simplex: Simplex) -> Iterator[pa.RecordBatch]:
    """Integer vectors with their apexes."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            points = integers(_matrix(part["embedding"]))
            apexes = simplex.apexes(points)
            lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel()))
                     for x in (points.astype(np.int32), apexes)]
            yield pa.record_batch([part["vec_id"], *lists], names=["vec_id", "point", "apex"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray,
              simplex: Simplex) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            points = _matrix(part["point"]).astype(np.int64)
            yield part, points, *nearest(points, _matrix(part["apex"]), centroids, simplex)


def _totals(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex) -> Iterator[pa.RecordBatch]:
    """A task's sum of every component (and, at place -1, number of vectors) of every cluster."""
    sums = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
    for _, points, cluster, _ in _assigned(batches, centroids, simplex):
        for number in np.unique(cluster):
            members = points[cluster == number]
            sums[number] += np.append(members.sum(axis=0), len(members))
    cluster, place = np.divmod(np.arange(sums.size), DIMENSIONS + 1)
    place[place == DIMENSIONS] = -1
    yield pa.record_batch([cluster, place, sums.ravel()], names=["cluster", "place", "total"])


def _labelled(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex) -> Iterator[pa.RecordBatch]:
    for part, _, cluster, squares in _assigned(batches, centroids, simplex):
        yield pa.record_batch([part["vec_id"], cluster.astype(np.int32), squares], names=["vec_id", "cluster", "distance"])


def first_centroids(vectors: DataFrame) -> np.ndarray:
    """The CLUSTERS vectors whose ids have the smallest hashes, in the order of these hashes."""
    place = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(place, "embedding").limit(CLUSTERS).collect()
    return integers(np.array([row["embedding"] for row in rows], np.float64).reshape(-1, DIMENSIONS))


def moved(centroids: np.ndarray, points: DataFrame, simplex: Simplex) -> np.ndarray:
    """Every centroid replaced by the floored mean of its vectors; one without vectors stays."""
    sums = points.mapInArrow(partial(_totals, centroids=centroids, simplex=simplex), "cluster long, place long, total long")
    found = {(r["cluster"], r["place"]): r["total"] for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()}
    return np.array([[found[c, p] // found[c, -1] for p in range(DIMENSIONS)] if found.get((c, -1)) else centroid
                     for c, centroid in enumerate(centroids.tolist())], np.int64)


def clustered(vectors: DataFrame) -> DataFrame:
    """Clusters of `vectors` (vec_id, embedding): vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Distances are squared. Only centroids and one sum per cluster and component reach the driver.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(_IS_WHOLE)
    centroids = first_centroids(whole)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    simplex = simplex_of(centroids)
    points = store(whole.mapInArrow(partial(_located, simplex=simplex), _POINTS_DDL), "points")
    for _ in range(ROUNDS):
        centroids = moved(centroids, points, simplex)
    labelled = points.select("vec_id", "point", "apex").mapInArrow(
        partial(_labelled, centroids=centroids, simplex=simplex), "vec_id long, cluster int, distance long")
    labelled = store(labelled, "clusters")
    inertia = {r["cluster"]: r["total"] for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, total in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings of a folder."""
    return clustered(spark.read.parquet(f"{folder}/embeddings.parquet"))
