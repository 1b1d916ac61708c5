"""Clustering of vectors around centroids in whole numbers, so that every run gives the same result.

Vectors are rounded to integers, and a few of them serve as pivots.  Seen from
the pivots, a vector is the apex of a simplex whose base they are: its distances
to them, measured once and kept, give its place along the base and its height
above it.  Two apexes are never closer than if both stood on the same side of
the base, and never farther apart than on opposite sides.  These two bounds,
which need as many numbers as there are pivots, leave few centroids to compare
with a vector in full, component by component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import cut_lineage, slices

PIVOTS = 16
# Vectors that a task compares with the centroids at once.
ROWS = 1024
# Components must stay below this, so that no squared distance leaves 64 bits.
LARGEST = 2**27
# Share of a squared distance that rounding may cost; bounds are widened by it.
ROUNDING = 1e-7


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer matrices."""
    return np.stack([((a - row) ** 2).sum(1) for row in b], axis=1)


class Simplex:
    """The pivots, each the point that stands highest above those chosen before."""

    def __init__(self, points: np.ndarray, most: int = PIVOTS):
        self.pivots, self.base = points[:1], np.empty((0, 0))
        while len(self.pivots) < most:
            apexes = self.apexes(squares(points, self.pivots))
            top = int(apexes[:, -1].argmax())
            # A pivot close to the base of the others would make all coordinates inexact.
            if apexes[top, -1] ** 2 <= 1e-3 * (apexes**2).sum(1).max():
                break
            self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), apexes[top]])
            self.pivots = np.vstack([self.pivots, points[top]])

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Places along the base and, last, the height above it, from the squared distances to the pivots."""
        first = distances[:, :1].astype(float)
        along = (first + (self.base**2).sum(1) - distances[:, 1:]) / 2
        along = np.linalg.solve(self.base, along.T).T if len(self.base) else along
        height = np.sqrt(np.maximum(first - (along**2).sum(1, keepdims=True), 0))
        return np.hstack([along, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and its squared distance.

    ``apexes`` and ``tips`` are the apexes of the vectors and of the centroids.
    """
    size = (apexes**2).sum(1)[:, None] + (tips**2).sum(1)
    lower = size - 2 * apexes @ tips.T
    upper = lower + 4 * apexes[:, -1:] * tips[:, -1]
    slack = ROUNDING * size + ROUNDING
    row, column = np.nonzero(lower - slack <= (upper + slack).min(1, keepdims=True))
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    exact[row, column] = ((vectors[row] - centroids[column]) ** 2).sum(1)
    cluster = exact.argmin(1)
    return cluster, exact[np.arange(len(exact)), cluster]


def quantised(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``v``: floor(scale * x) of every component of the vectors that have ``width`` finite ones."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.filter((F.size("embedding") == width) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v")
    )


def _unpacked(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.Series, np.ndarray, np.ndarray]]:
    """Ids, vectors and apexes of a bounded number of rows at a time."""
    for frame in frames:
        for some in slices(frame, ROWS):
            vectors = np.frombuffer(b"".join(some["v"]), "<i4").reshape(len(some), -1).astype(np.int64)
            yield some["vec_id"], vectors, np.frombuffer(b"".join(some["apex"])).reshape(len(some), -1)


def placed(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    """The vectors with their apexes above the pivots, both as bytes: measured once, for all rounds."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for some in slices(frame, ROWS):
                v = np.stack(some["v"])
                if np.abs(v).max() >= LARGEST:
                    raise ValueError(f"a component of a vector reaches {LARGEST} after rounding")
                apexes = simplex.apexes(squares(v, simplex.pivots))
                yield pd.DataFrame({"vec_id": some["vec_id"], "v": map(bytes, v.astype("<i4")), "apex": map(bytes, apexes)})

    return vectors.mapInPandas(run, "vec_id long, v binary, apex binary")


def moved(points: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of the vectors nearest to each; those without vectors stay."""
    tips = simplex.apexes(squares(centroids, simplex.pivots))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Each task adds up its own vectors first and hands over one row for each component of a centroid.
        total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, vectors, apexes in _unpacked(frames):
            cluster, _ = nearest(vectors, apexes, centroids, tips)
            np.add.at(total, cluster, vectors)
            n += np.bincount(cluster, minlength=len(centroids))
        cluster, component = np.nonzero(np.broadcast_to(n[:, None] > 0, total.shape))
        yield pd.DataFrame({"cluster": cluster, "component": component, "total": total[cluster, component], "n": n[cluster]})

    sums = points.mapInPandas(run, "cluster int, component int, total long, n long").groupBy("cluster", "component")
    centroids = centroids.copy()
    for row in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        centroids[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return centroids


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """The cluster of every vector after ``rounds`` moves of ``k`` centroids.

    Columns: vec_id, cluster, distance (squared, to the final centroid),
    cluster_inertia and inertia (distances summed over the cluster and over all),
    centroid_sha256 (of the final centroid's components, joined by commas).

    Takes part: every row whose ``embedding`` has exactly ``width`` components,
    none of them null or not finite; rows that repeat count each time.  The first
    centroids are the ``k`` vectors (all, if fewer) with the smallest SHA-256 of
    ``<seed>:<vec_id>``, without a number for a null id.  No vectors give no rows.
    """
    spark = vectors.sparkSession
    kept = quantised(vectors, width, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["v"] for r in kept.orderBy(drawn, "v").limit(k).collect()], np.int64).reshape(-1, width)
    if not len(centroids):
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    simplex = Simplex(centroids)
    points = cut_lineage(placed(kept, simplex))
    for _ in range(rounds):
        centroids = moved(points, simplex, centroids)
    tips = simplex.apexes(squares(centroids, simplex.pivots))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, *places in _unpacked(frames):
            number, distance = nearest(*places, centroids, tips)
            yield pd.DataFrame({"vec_id": ids, "cluster": number, "distance": distance})

    assigned = cut_lineage(points.mapInPandas(run, "vec_id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row for each centroid, whatever the number of vectors.
    summary = spark.createDataFrame(
        [(c, d, sum(inertia.values()), digests[c]) for c, d in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", *summary.columns[1:])
