"""K-means clusters of vectors, exact in integers, with most distances ruled out by a rotated sketch.

Components are scaled and rounded down to integers, so that sums, centroids
and distances are exact and do not depend on the order of the work.  Once,
every vector is rotated to the principal axes of the data, and its leading
coordinates and the length of the rest are stored.  The squared distance of
the leading coordinates plus the squared difference of the rest lengths is
never more than the full squared distance.  In each round a vector therefore
compares sketches with all centroids and verifies in integers only those that
could still be nearest.

A task sends one row of sums for each centroid, so a cluster of any size costs
the shuffle as much as a small one.  Only centroids and the axes, whose sizes
are parameters, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.columns import written

SCALE, AXES = 64, 16
#: Scaled components up to this size have squared distances that fit into 64 bits for up to 64 dimensions.
LARGEST = 2**27
_SUMS = "cluster int, n long, sums array<long>"


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """Rows of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def integer_vectors(vectors: DataFrame, dimensions: int, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``point``, the floor of ``scale`` times each component.

    Vectors of another length, those that are null or hold a null or
    non-finite component, and those with a scaled component beyond
    ``LARGEST`` are left out.
    """
    usable = vectors.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).filter(
        (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    )
    return usable.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("point"))


def principal_axes(points: DataFrame, dimensions: int, axes: int = AXES) -> np.ndarray:
    """The directions along which the points vary most, one a column."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, products = 0, np.zeros(dimensions), np.zeros((dimensions, dimensions))
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0), np.float64)
                n, total, products = n + len(x), total + x.sum(axis=0), products + x.T @ x
        rows = np.vstack([np.append(total, n), np.hstack([products, np.zeros((dimensions, 1))])])
        yield pa.RecordBatch.from_arrays([pa.array(range(dimensions + 1), pa.int32()), pa.array(rows.tolist())], ["row", "moments"])

    # Tasks add up on their way, so the driver receives one matrix.
    summed = (
        points.select("point").mapInArrow(moments, "row int, moments array<double>")
        .select("row", F.posexplode("moments").alias("column", "moment"))
        .groupBy("row", "column").agg(F.sum("moment").alias("moment"))
    )
    table = np.zeros((dimensions + 1, dimensions + 1))
    for row in summed.toLocalIterator():
        table[row.row, row.column] = row.moment
    mean = table[0, :-1] / max(table[0, -1], 1)
    _, directions = np.linalg.eigh(table[1:, :-1] / max(table[0, -1], 1) - np.outer(mean, mean))
    return directions[:, ::-1][:, :axes]


def _sketch(points: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates, and the length of what they leave out."""
    leading = points @ axes
    return leading, np.sqrt(np.maximum((points**2).sum(axis=1) - (leading**2).sum(axis=1), 0))


def nearest_centroids(points: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of the nearest centroid of each point; ties go to the smaller number."""
    of_leading, of_rest = _sketch(centroids.astype(np.float64), axes)
    least = (rest[:, None] - of_rest) ** 2
    for axis in range(axes.shape[1]):
        least += (leading[:, axis, None] - of_leading[:, axis]) ** 2
    exact = lambda of, centroid: ((points[of] - centroids[centroid]) ** 2).sum(axis=1)
    every = np.arange(len(points))
    nearest = least.argmin(axis=1)
    distance = exact(every, nearest)
    # Rounding in the sketch must never rule out the nearest centroid.
    slack = 1e-9 * ((points.astype(np.float64) ** 2).sum(axis=1) + (centroids.astype(np.float64) ** 2).sum(axis=1).max()) + 1e-6
    for centroid in range(len(centroids)):
        left = np.flatnonzero((least[:, centroid] <= distance + slack) & (nearest != centroid))
        found = exact(left, centroid)
        closer = (found < distance[left]) | ((found == distance[left]) & (centroid < nearest[left]))
        nearest[left[closer]], distance[left[closer]] = centroid, found[closer]
    return nearest, distance


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, key: str = "vec_id", vector: str = "embedding",
    scale: int = SCALE, axes: int = AXES, seed: int = 1,
) -> tuple[DataFrame, list[list[int]]]:
    """Cluster the usable vectors: ``vec_id``, ``cluster`` and ``distance`` (squared) for each, and the centroids.

    The first centroids are the vectors whose ids have the smallest SHA-256
    of ``<seed>:<id>``.  In each round every vector goes to its nearest
    centroid (ties: the smaller number), and a centroid becomes the floor of
    the mean of its vectors; one without vectors stays.  With fewer vectors
    than ``clusters``, each is a centroid.  See ``integer_vectors`` for those
    that take no part; an empty table has no centroids.  Rows that repeat an
    id count each; other columns are ignored.
    """
    points = integer_vectors(vectors, dimensions, key, vector, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    kind = points.schema["vec_id"].dataType.simpleString()
    centroids = np.array([r.point for r in points.filter("vec_id IS NOT NULL").orderBy(digest, "point").limit(clusters).collect()], np.int64)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), []
    rotation = principal_axes(points, dimensions, axes)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leading, rest = _sketch(_matrix(batch.column(1), np.float64), rotation)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(leading.ravel()), leading.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest)], ["vec_id", "point", "leading", "rest"])

    rotated = written(points.mapInArrow(rotate, f"vec_id {kind}, point array<long>, leading array<double>, rest double"), "rotated-vectors")

    def place(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        point = _matrix(batch.column("point"))
        return point, *nearest_centroids(point, _matrix(batch.column("leading"), np.float64), batch.column("rest").to_numpy(), centres, rotation)

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(len(centres), np.int64), np.zeros(centres.shape, np.int64)
            for batch in batches:
                if len(batch):
                    point, nearest, _ = place(batch, centres)
                    counts += np.bincount(nearest, minlength=len(centres))
                    for cluster in np.unique(nearest):
                        sums[cluster] += point[nearest == cluster].sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(centres)), pa.int32()), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

        # Summed as decimals: the sums of all tasks together may pass 64 bits.
        sums = rotated.mapInArrow(add_up, _SUMS).select("cluster", "n", F.posexplode("sums").alias("component", "total"))
        means = sums.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        centroids = centroids.copy()
        for row in means.filter("n > 0").collect():
            centroids[row.cluster, row.component] = int(row.total) // row.n

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, nearest, distance = place(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return written(rotated.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters"), centroids.tolist()


def with_inertia(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add ``cluster_inertia`` and ``inertia`` (squared distances summed over the cluster and over all) and ``centroid_sha256``."""
    digests = assigned.sparkSession.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids)], "number int, components string")
    sums = assigned.groupBy(F.col("cluster").alias("number")).agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    # One row for each centroid, so the side to broadcast has a known size.
    summary = sums.join(digests, "number").select("number", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), F.sha2(F.col("components").cast("binary"), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(summary), F.col("cluster") == F.col("number")).drop("number")
