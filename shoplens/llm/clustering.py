"""Clusters of vectors around centroids, with Orchard's search for the nearest centroid.

Each centroid keeps a list of the others, nearest first.  A vector starts at one centroid and
walks its list; whenever a listed centroid is closer to the vector, the search jumps to that
one's list.  By the triangle inequality it can stop as soon as the list is beyond twice the
present distance.  All arithmetic is on whole numbers, so results do not depend on how the
rows are split among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = "1"
BATCH_ROWS = 10_000


class Centroids:
    """Centroids of whole numbers, each with the others sorted by their distance from it."""

    def __init__(self, points: np.ndarray):
        self.points = points
        gaps = np.stack([((points - p) ** 2).sum(1) for p in points])
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, 1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest centroid; of equally near ones the first."""
        best = np.zeros(len(x), int)
        gap = ((x - self.points[0]) ** 2).sum(1)
        visited = np.zeros((len(x), len(self.points)), bool)
        visited[:, 0] = True
        rows, place = np.arange(len(x)), np.ones(len(x), int)
        while True:
            rows = rows[place[rows] < len(self.points)]
            # equal distances go on, since a centroid at exactly twice the distance may be as near
            rows = rows[self.gaps[best[rows], place[rows]] <= 4 * gap[rows]]
            if not len(rows):
                return best, gap
            other = self.lists[best[rows], place[rows]]
            place[rows] += 1
            new = ~visited[rows, other]
            at, other = rows[new], other[new]
            visited[at, other] = True
            found = ((x[at] - self.points[other]) ** 2).sum(1)
            closer = (found < gap[at]) | ((found == gap[at]) & (other < best[at]))
            at = at[closer]
            best[at], gap[at], place[at] = other[closer], found[closer], 1


def usable_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, embedding) of the vectors with exactly ``dimensions`` components, none null or non-finite."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return vectors.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & finite)


def _whole_numbers(column: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """``floor(scale * component)`` as integers; an error where squared distances would not fit 64 bits."""
    x = np.floor(pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float) * scale)
    if len(x) and np.abs(x).max() > np.sqrt(2**60 / dimensions) / 2:
        raise OverflowError("components are too large for exact distances; use a smaller scale")
    return x.astype(np.int64).reshape(-1, dimensions)


def first_centroids(vectors: DataFrame, clusters: int, dimensions: int, scale: int, seed: str) -> np.ndarray:
    """The vectors whose salted ids have the smallest SHA-256, in that order; rows without an id are never chosen."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where(F.col("vec_id").isNotNull()).orderBy(drawn, "embedding").limit(clusters).collect()
    return _whole_numbers(pa.array([r["embedding"] for r in rows], pa.list_(pa.float64())), dimensions, scale)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: str = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's cluster, and the final centroids in units of 1 / ``scale``.

    The table has vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all vectors) and centroid_sha256, the digest of the
    centroid's components joined by commas.  Every round assigns all vectors and moves each
    centroid to the rounded-down mean of its own; one without vectors stays.  Vectors that are
    null, of another length or hold null or non-finite components are left out.  Repeated rows
    count each time.  With fewer vectors than ``clusters`` each starts a cluster; with none the
    table is empty.
    """
    usable = usable_vectors(vectors, dimensions)
    points = first_centroids(usable, clusters, dimensions, scale, seed)
    if not len(points):
        numbers = [F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")]
        return usable.select("vec_id", F.lit(0).alias("cluster"), *numbers, F.lit("").alias("centroid_sha256")).where(F.lit(False)), points
    for _ in range(rounds):
        points = _moved(usable, points, dimensions, scale)

    table = Centroids(points)
    schema = usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, gap = table.nearest(_whole_numbers(batch.column(1), dimensions, scale))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best.astype(np.int32)), pa.array(gap)], schema.names)

    assigned = saved(usable.mapInArrow(assign, schema), "assigned")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]
    total = int(sum(r["inertia"] for r in sums))
    facts = [(r["cluster"], int(r["inertia"]), total, digests[r["cluster"]]) for r in sums]
    # one row per cluster
    facts = usable.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:]), points


def _moved(usable: DataFrame, points: np.ndarray, dimensions: int, scale: int) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down."""
    table = Centroids(points)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(points), np.int64), np.zeros(points.shape, np.int64)
        for batch in batches:
            x = _whole_numbers(batch.column(0), dimensions, scale)
            best, _ = table.nearest(x)
            count += np.bincount(best, minlength=len(points))
            np.add.at(total, best, x)
        cluster, place = np.divmod(np.arange(total.size), dimensions)
        columns = [cluster, place, total.ravel(), np.repeat(count, dimensions)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total", "count"])

    parts = usable.select("embedding").mapInArrow(add_up, "cluster long, place long, total long, count long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "count")]
    moved = points.copy()
    for r in parts.groupBy("cluster", "place").agg(*exact).where(F.col("count") > 0).collect():
        moved[r["cluster"], r["place"]] = int(r["total"]) // int(r["count"])
    return moved
