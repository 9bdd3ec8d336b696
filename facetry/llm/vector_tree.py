"""Approximate nearest neighbours by cosine in a hierarchical k-means tree.

The tree is fitted on a bounded sample and sent to every task; all vectors are
indexed, each in the leaf its direction leads to.  A search walks the tree
best-bin-first: it goes down to the nearest leaf and keeps the branches it
passed in a priority queue, to continue from the nearest one.  How many leaves
a search visits is calibrated: exact neighbours of some queries are found by
brute force, and visits widen until the wanted share of them is reached.

Equal vectors are one entry that keeps as many of its smallest ids as an
answer can hold, so thousands of copies weigh as much as one.  Large leaves
are split over tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetry.llm.columns import sample_rows, written

SAMPLE_VECTORS = 20_000
LEAF_VECTORS = 2000
BRANCHES = 8
#: Recall to reach on the calibration queries, and their number.
RECALL, CALIBRATION_QUERIES = 0.95, 200
#: At most so many vectors of a leaf are searched by one task.
PART_VECTORS = 8192


@dataclass
class Tree:
    """A node: the directions of its branches, or a numbered leaf."""

    centres: np.ndarray | None = None
    branches: list[Tree] = field(default_factory=list)
    leaf: int = -1

    def leaves(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        waiting, made = [(0.0, 0, self)], 1
        while waiting:
            _, _, node = heapq.heappop(waiting)
            while node.centres is not None:
                distance = -(node.centres @ vector)
                nearest = int(distance.argmin())
                for i, branch in enumerate(node.branches):
                    if i != nearest:
                        heapq.heappush(waiting, (float(distance[i]), made, branch))
                        made += 1
                node = node.branches[nearest]
            yield node.leaf


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_tree(sample: np.ndarray, leaf_share: float, branches: int = BRANCHES, seed: int = 11) -> Tree:
    """Split unit vectors by k-means until a leaf holds at most ``leaf_share`` of them."""
    rng, number = np.random.default_rng(seed), iter(range(len(sample) + 1))

    def grow(points: np.ndarray) -> Tree:
        if len(points) <= max(leaf_share * len(sample), 2 * branches):
            return Tree(leaf=next(number))
        centres = points[rng.choice(len(points), branches, replace=False)]
        for _ in range(10):
            nearest = (points @ centres.T).argmax(axis=1)
            sums = np.stack([points[nearest == i].sum(axis=0) for i in range(branches)])
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
        nearest = (points @ centres.T).argmax(axis=1)
        full = [i for i in range(branches) if (nearest == i).any()]
        if len(full) < 2:
            return Tree(leaf=next(number))
        return Tree(centres[full], [grow(points[nearest == i]) for i in full])

    return grow(sample)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def nearest_rows(query: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``vectors`` among the ``count`` with the largest cosine, ties at the end included, and their cosines."""
    rough = vectors @ query / (lengths * np.linalg.norm(query))
    last = np.partition(rough, -count)[-count] if len(rough) > count else -np.inf
    rows = np.flatnonzero(rough >= last - 1e-9)
    # Summed row by row, so that equal vectors score equally wherever they stand.
    return rows, (vectors[rows] * query).sum(axis=1) / (np.sqrt((vectors[rows] ** 2).sum(axis=1)) * np.sqrt((query**2).sum()))


def distinct_vectors(vectors: DataFrame, key: str, vector: str, keep: int) -> DataFrame:
    """Each usable vector once: ``entry`` (its smallest id), ``vector`` and ``ids``, its ``keep`` smallest ids."""
    usable = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        usable.withColumn("rank", rank).filter(F.col("rank") <= keep).groupBy("vector")
        .agg(F.min("id").alias("entry"), F.sort_array(F.collect_list("id")).alias("ids"))
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    leaf_vectors: int = LEAF_VECTORS, recall: float = RECALL, sample_vectors: int = SAMPLE_VECTORS,
) -> DataFrame:
    """The ``k`` nearest other rows of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` are rows of ``vectors``.  Score is the cosine in double
    precision; ties go to the smaller id.  Rows whose vector is null, zero or
    holds a null or non-finite number take no part.  All vectors have one
    length.  Repeated rows of one id count as one; other columns are ignored.
    """
    kind = vectors.schema[key].dataType.simpleString()
    entries = written(distinct_vectors(vectors, key, vector, k + 1), "distinct-vectors")
    total = entries.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    sample = units(_matrix(sample_rows(entries.select("vector"), sample_vectors).toArrow()["vector"]))
    tree = fit_tree(sample, leaf_vectors / total)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [next(tree.leaves(v)) for v in units(_matrix(batch.column(1)))] if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int32())], ["entry", "vector", "ids", "leaf"])

    indexed = written(entries.select("entry", "vector", "ids").mapInArrow(place, f"entry {kind}, vector array<double>, ids array<{kind}>, leaf int"), "vector-index")
    asked = queries.select(F.col(key).alias("query_id"), F.col(vector).cast("array<double>").alias("asked")).distinct()
    asked = written(asked.join(indexed, F.col("asked") == F.col("vector")).select("query_id", "entry", "vector"), "vector-queries")
    searched = asked.select("entry", "vector").distinct()

    visits = _visits(tree, indexed, searched, k, recall)
    # One row for each leaf of the tree, whose size the sample bounds.
    held = {r.leaf: r.n for r in indexed.groupBy("leaf").agg(F.sum(F.size("ids")).alias("n")).collect()}

    def visited(vector: np.ndarray) -> list[int]:
        """The leaves to search: so many as calibrated, and more until they hold an answer besides the query itself."""
        found, n = [], 0
        for leaf in tree.leaves(vector):
            if len(found) >= visits and n > k:
                break
            found.append(leaf)
            n += held.get(leaf, 0)
        return found

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [visited(v) for v in (units(_matrix(batch.column(1))) if len(batch) else [])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], ["entry", "vector", "leaves"])

    parts = indexed.groupBy("leaf").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts")).withColumnRenamed("leaf", "of_leaf")
    walked = searched.mapInArrow(walk, f"entry {kind}, vector array<double>, leaves array<int>").select("entry", "vector", F.explode("leaves").alias("leaf"))
    left = walked.join(parts, F.col("leaf") == F.col("of_leaf")).select("entry", "vector", "leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    right = indexed.join(parts, F.col("leaf") == F.col("of_leaf")).select("ids", "vector", "leaf", F.pmod(F.xxhash64("entry"), "parts").cast("int").alias("part"))

    def search(wanted: pa.Table, held: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if len(wanted) and len(held):
            points, ids = _matrix(held["vector"]), held["ids"].to_pylist()
            lengths = np.linalg.norm(points, axis=1)
            for entry, query in zip(wanted["entry"].to_pylist(), _matrix(wanted["vector"])):
                rows, scores = nearest_rows(query, points, lengths, k + 1)
                best = heapq.nsmallest(k + 1, ((-s, i) for r, s in zip(rows.tolist(), scores.tolist()) for i in ids[r]))
                for column, values in zip(out, ([entry] * len(best), [i for _, i in best], [-s for s, _ in best])):
                    column.extend(values)
        return pa.table(dict(zip(("entry", "vec_id", "score"), (pa.array(out[0], held.schema.field("ids").type.value_type), pa.array(out[1], held.schema.field("ids").type.value_type), pa.array(out[2], pa.float64())))))

    found = left.groupBy("leaf", "part").cogroup(right.groupBy("leaf", "part")).applyInArrow(search, f"entry {kind}, vec_id {kind}, score double")
    nearest = Window.partitionBy("entry").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= k + 1)
    answers = asked.select("query_id", F.col("entry").alias("of")).join(found, F.col("of") == F.col("entry")).filter("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def _visits(tree: Tree, indexed: DataFrame, searched: DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that the wanted share of exact neighbours lies in them."""
    chosen = sample_rows(searched, CALIBRATION_QUERIES).toArrow()
    if not len(chosen):
        return 1
    queries = _matrix(chosen["vector"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points, leaves = _matrix(batch.column(0)), batch.column(1).to_numpy()
                lengths = np.linalg.norm(points, axis=1)
                for i, query in enumerate(queries):
                    rows, scores = nearest_rows(query, points, lengths, k + 1)
                    rows, scores = rows[(top := np.argsort(-scores, kind="stable")[: k + 1])], scores[top]
                    yield pa.RecordBatch.from_arrays([pa.array([i] * len(rows), pa.int32()), pa.array(leaves[rows], pa.int32()), pa.array(scores)], ["query", "leaf", "score"])

    top = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    exact = indexed.select("vector", "leaf").mapInArrow(scan, "query int, leaf int, score double").withColumn("top", top).filter(F.col("top") <= k + 1)
    order = [{leaf: n for n, leaf in enumerate(tree.leaves(v), 1)} for v in units(queries)]
    # The query itself is always in the first leaf and proves nothing.
    needed = sorted(order[r.query][r.leaf] for r in exact.filter("top > 1").collect())
    return needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1] if needed else 1
