"""Clustering of embeddings around centroids in whole numbers, so that every run gives the same result.

The nearest centroid of a vector is found by a tournament.  For each pair of centroids the plane
halfway between them is known beforehand as an integer normal and threshold.  The sign of one
linear test says which of the two is nearer, so a vector needs one test fewer than there are
centroids, and only the winner's distance is worked out.  A vector on the plane goes to the
smaller number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.storage import join_path, materialize

_LIMIT = (1 << 27) - 1  # with up to 128 components, every test and distance then fits 64 bits
_ROWS = 4096  # vectors compared at a time


class Bisectors:
    """Normals and thresholds of the planes between all pairs of centroids (``k * k * width`` numbers)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        norms = np.square(centroids).sum(axis=1)
        self.thresholds = norms[None, :] - norms[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid and the squared distance to it."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner, np.square(vectors - self.centroids[winner]).sum(axis=1)


def whole_vectors(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id, vector``: the sound vectors of ``width`` components, each as ``floor(scale * x)``.

    Left out are vectors that are null, of another length, or hold a null, NaN or infinite number.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = (F.size(vector) == width) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    bound = float(_LIMIT)
    number = lambda x: F.greatest(F.lit(-bound), F.least(F.lit(bound), F.floor(x * float(scale)).cast("double"))).cast("int")
    return embeddings.where(sound).select("vec_id", F.transform(vector, number).alias("vector"))


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.int64).reshape(len(column), width)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, in that order; fewer if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order, "vector").limit(k).select("vector").collect()
    return np.array([row["vector"] for row in rows], dtype=np.int64)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` for every vector."""
    planes = vectors.sparkSession.sparkContext.broadcast(Bisectors(centroids))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in rows:
            for at in range(0, len(whole), _ROWS):
                batch = whole.slice(at, _ROWS)
                cluster, distance = planes.value.nearest(_numbers(batch.column(1), centroids.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(batches, f"vec_id {kind}, cluster int, distance long")


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of the vectors nearest to it; one without vectors stays.

    Tasks add up their own vectors, so that only sums are shuffled and ``k`` of them reach the driver.
    """
    planes = vectors.sparkSession.sparkContext.broadcast(Bisectors(centroids))
    k, width = centroids.shape

    def sums(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for whole in rows:
            for at in range(0, len(whole), _ROWS):
                numbers = _numbers(whole.column(1).slice(at, _ROWS), width)
                cluster, _ = planes.value.nearest(numbers)
                np.add.at(total, cluster, numbers)
                count += np.bincount(cluster, minlength=k)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some.astype(np.int32)), pa.array(count[some]), pa.array(list(total[some]), pa.list_(pa.int64()))],
            ["cluster", "vectors", "total"],
        )

    parts = vectors.mapInArrow(sums, "cluster int, vectors long, total array<long>")
    rows = parts.groupBy("cluster").agg(
        F.sum("vectors").alias("vectors"), *[F.sum(F.get("total", F.lit(i))).alias(f"total_{i}") for i in range(width)]
    ).collect()
    moved = centroids.copy()
    for row in rows:
        moved[row["cluster"]] = [row[f"total_{i}"] // row["vectors"] for i in range(width)]
    return moved


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def _fits(total: Column) -> Column:
    """A sum as ``long``; null if it is too large for one."""
    return F.try_sum(total)


def cluster_vectors(
    embeddings: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every sound vector.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns don't matter.  Vectors that are
    null, don't have ``width`` components, or hold a null, NaN or infinite one have no row.
    Components count as ``floor(scale * x)``, at most 2**27 - 1 either way.  ``distance`` is squared,
    and the two sums of it are null where they don't fit a ``long``.  Repeated rows each count and
    each get a row; with fewer than ``k`` vectors each starts a cluster; an empty table gives no rows.
    """
    if not 1 <= width <= 128:
        raise ValueError(f"width must be from 1 to 128, not {width}")
    spark = embeddings.sparkSession
    vectors = whole_vectors(embeddings, width, scale)
    centroids = first_centroids(vectors, k, seed)
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    assigned = materialize(assign(vectors, centroids))
    digests = spark.createDataFrame([(i, _digest(c)) for i, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    per_cluster = assigned.groupBy("cluster").agg(_fits(F.col("distance")).alias("cluster_inertia"))
    total = assigned.agg(_fits(F.col("distance")).alias("inertia"))
    # k rows at most.
    clusters = F.broadcast(per_cluster.join(digests, "cluster"))
    return assigned.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", total.scalar().alias("inertia"), "centroid_sha256"
    )


def clusters_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the vectors of ``embeddings`` with 64 components."""
    return cluster_vectors(spark.read.parquet(join_path(folder, "embeddings.parquet")))
