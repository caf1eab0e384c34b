"""Clusters of vectors around centroids, in exact integer arithmetic.

Components become integers, so sums, means and distances are exact and a run gives the same clusters however the rows
are partitioned. Each round sends a vantage-point tree over the centroids to the tasks (k centroids, whatever the
number of vectors) and brings back one sum per centroid and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.llm.frames import read_table, stored

DIMENSIONS = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3

_LARGEST = 1 << 27  # squared distances of 64 such components still fit in 63 bits
_ROWS = 4096


@dataclass
class _Node:
    """A vantage point, and the centroids nearer to it (inner) and farther from it (outer) with their distance ranges."""

    point: int
    inner: int | None = None
    outer: int | None = None
    inner_range: tuple[float, float] = (0.0, 0.0)
    outer_range: tuple[float, float] = (0.0, 0.0)


@dataclass
class VantageTree:
    """Finds the nearest of a few integer points; of equally near ones the one with the smallest number."""

    points: np.ndarray
    nodes: list[_Node] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._grow(np.arange(len(self.points)))

    def _grow(self, members: np.ndarray) -> int:
        at = len(self.nodes)
        node = _Node(int(members[0]))
        self.nodes.append(node)
        rest = members[1:]
        if len(rest):
            away = np.sqrt(_squared(self.points[rest], self.points[node.point]).astype(float))
            order = np.argsort(away, kind="stable")
            half = (len(rest) + 1) // 2
            near, far = order[:half], order[half:]
            node.inner, node.inner_range = self._grow(rest[near]), (away[near[0]], away[near[-1]])
            if len(far):
                node.outer, node.outer_range = self._grow(rest[far]), (away[far[0]], away[far[-1]])
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of the point nearest to each vector.

        Each vector opens its own most promising branch next and stops when no open branch can hold a point as near
        as its best one. Bounds are rounded outwards, so a branch that may hold an equally near point is opened.
        """
        size = len(vectors)
        best = np.full(size, np.iinfo(np.int64).max)
        number = np.full(size, len(self.points))
        bound = np.full((size, len(self.nodes)), np.inf)
        bound[:, 0] = 0.0
        active = np.arange(size)
        while len(active):
            branch = bound[active].argmin(1)
            least = bound[active, branch]
            going = least <= np.sqrt(best[active].astype(float)) * (1 + 1e-12) + 1e-6
            going &= np.isfinite(least)
            active, branch = active[going], branch[going]
            for at in np.unique(branch):
                node, rows = self.nodes[at], active[branch == at]
                bound[rows, at] = np.inf
                squared = _squared(vectors[rows], self.points[node.point])
                better = (squared < best[rows]) | (squared == best[rows]) & (node.point < number[rows])
                best[rows[better]], number[rows[better]] = squared[better], node.point
                away = np.sqrt(squared.astype(float))
                for child, (low, high) in ((node.inner, node.inner_range), (node.outer, node.outer_range)):
                    if child is not None:
                        bound[rows, child] = np.maximum(np.maximum(away - high, low - away), 0.0)
        return number, best


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for at in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(at, _ROWS)
            yield batch, np.asarray(batch.column("components").flatten()).astype(np.int64).reshape(-1, dimensions)


def _sums(batches: Iterator[pa.RecordBatch], tree: VantageTree) -> Iterator[pa.RecordBatch]:
    """Vectors and component sums of each cluster in this task's rows."""
    k, dimensions = tree.points.shape
    total, count = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
    for _, vectors in _blocks(batches, dimensions):
        number, _ = tree.nearest(vectors)
        np.add.at(total, number, vectors)
        count += np.bincount(number, minlength=k)
    have = np.flatnonzero(count)
    yield pa.record_batch({
        "cluster": pa.array(np.repeat(have, dimensions).astype(np.int32)),
        "component": pa.array(np.tile(np.arange(dimensions), len(have)).astype(np.int32)),
        "total": pa.array(total[have].ravel()),
        "n": pa.array(np.repeat(count[have], dimensions)),
    })


def _assigned(batches: Iterator[pa.RecordBatch], tree: VantageTree) -> Iterator[pa.RecordBatch]:
    for batch, vectors in _blocks(batches, tree.points.shape[1]):
        number, squared = tree.nearest(vectors)
        yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": pa.array(number.astype(np.int32)), "distance": pa.array(squared)})


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, components): the vectors of the right length, every component x as floor(scale * x).

    Vectors that are null or hold a null, a NaN or an infinity are left out, and so are those with a component beyond
    2^27 after scaling, whose squared distances would not fit in a long.
    """
    limit = F.lit(float(_LARGEST // scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & x.cast("double").between(-limit, limit))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where((F.size("embedding") == dimensions) & usable).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("components"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose hash of seed and id is smallest, in that order; all of them if there are fewer."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(drawn, "components").limit(k).select("components").collect()
    return np.array([r[0] for r in rows], np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the floor of their vectors' mean; one without vectors stays. k * dimensions rows reach the driver."""
    tree = VantageTree(centroids)
    sums = vectors.mapInArrow(lambda rows: _sums(rows, tree), "cluster int, component int, total long, n long")
    sums = sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in sums.collect():
        moved[row.cluster, row.component] = int(row.total) // row.n
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1, dimensions: int = DIMENSIONS, scale: int = SCALE
) -> DataFrame:
    """Assign every usable row of `vectors` (vec_id, embedding) to one of k clusters.

    Returns vec_id, cluster, distance (squared, to the final centroid), cluster_inertia and inertia (distances summed
    over the cluster and over all), and centroid_sha256 (of the centroid's components, joined by commas). Repeated
    rows count and return as often as they stand there. Other columns are not read. See `integer_vectors` for the
    rows left out; without usable rows the result is empty.
    """
    spark = vectors.sparkSession
    vectors = stored(integer_vectors(vectors, dimensions, scale), "integer-vectors")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        centroids = np.zeros((1, dimensions), np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    tree = VantageTree(centroids)
    found = stored(vectors.mapInArrow(lambda rows: _assigned(rows, tree), "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {row.cluster: int(row.inertia) for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    summary = [(number, own, sum(inertia.values()), digest(centroids[number])) for number, own in inertia.items()]
    summary = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def centroid_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in 16 clusters after three rounds."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
