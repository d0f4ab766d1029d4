"""Centroid clustering in whole numbers, with each vector's centroid found by a knock-out of bisectors.

The plane halfway between two centroids says which of them is nearer: the sign
of one linear form with whole coefficients. The forms of all pairs are made once
for each round, and every vector then drops one centroid per test, so k - 1 tests
leave the nearest. Nothing is rounded: the outcome doesn't depend on how the
vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.llm.tables import stored

LARGEST = 1 << 24  # of a scaled component; sums of squares then stay exact in 64 bits


class Bisectors:
    """The planes between all pairs of centroids, as whole normals and thresholds."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid; of equally near ones the smallest."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            for holder in np.unique(best).tolist():
                own = np.flatnonzero(best == holder)
                side = vectors[own] @ self.normals[holder, rival] - self.thresholds[holder, rival]
                best[own[side > 0]] = rival  # on the plane itself the holder stays, whose number is smaller
        return best


def whole_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """``(vec_id, parts array<int>)``: each component x as floor(scale * x), for the vectors that can be clustered."""
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    # A null, NaN or infinite component fails the comparison.
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False)))
    return doubles.where((F.size("embedding") == length) & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("int")).alias("parts")
    )


def clustered(
    spark: SparkSession,
    vectors: DataFrame,
    count: int = 16,
    rounds: int = 3,
    length: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` for ``vectors(vec_id, embedding)``.

    The first centroids are the ``count`` vectors (all, if fewer) whose ids have
    the smallest digests with ``seed``. A round assigns every vector to the
    nearest and moves each centroid to the mean, rounded down; one without
    vectors stays. ``distance`` is the squared distance to the final centroid;
    the two inertias are its sums over the cluster and over all vectors.

    Vectors that are null, not of ``length``, hold a null or non-finite component
    or one beyond ``LARGEST / scale`` take no part. Rows that repeat an id each
    take part; a missing id is digested as an empty text. No vectors, no rows.
    """
    whole = stored(spark, whole_vectors(vectors, length, scale), "whole-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(digest, "parts").limit(count).select("parts").collect()
    if not first:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<int>"
        )
    centroids = np.array([r["parts"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(whole, centroids)
    assigned = stored(
        spark, whole.mapInArrow(_assigned(Bisectors(centroids)), "vec_id long, cluster int, distance long"), "assigned"
    )
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    # A row for each centroid.
    totals = [(k, n, sum(inertia.values()), centroids[k].tolist()) for k, n in inertia.items()]
    of_cluster = spark.createDataFrame(totals, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return assigned.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", *of_cluster.columns[1:])


def _matrix(batch: pa.RecordBatch, like: np.ndarray) -> np.ndarray:
    return batch["parts"].flatten().to_numpy().astype(np.int64).reshape(-1, like.shape[1])


def _moved(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the means of the vectors nearest to them; every task sums its own vectors first."""
    bisectors = Bisectors(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _matrix(batch, centroids)
            nearest = bisectors.nearest(vectors)
            for k in np.unique(nearest).tolist():
                sums[k] += vectors[nearest == k].sum(axis=0)
            sizes += np.bincount(nearest, minlength=len(centroids))
        cluster, place = (a.ravel().astype(np.int32) for a in np.indices(sums.shape))
        columns = [pa.array(cluster), pa.array(place), pa.array(sums.ravel()), pa.array(sizes[cluster])]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "place", "total", "n"])

    partial = whole.select("parts").mapInArrow(run, "cluster int, place int, total long, n long")
    sums = partial.where("n > 0").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")
    )
    moved = centroids.copy()
    for r in sums.collect():  # a row for each component of each centroid
        moved[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return moved


def _assigned(bisectors: Bisectors):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch, bisectors.centroids)
            nearest = bisectors.nearest(vectors)
            distance = ((vectors - bisectors.centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return run
