"""Periodic runs, integer clusters and toxic passages against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest

from facetry.llm import queries
from facetry.llm.centroid_clusters import cluster_vectors, with_inertia
from facetry.llm.periodic_runs import find_runs, periodic_runs
from facetry.llm.toxic_passages import PassageModel, maximal_segments, score_toxicity


def plain_runs(words, min_length):
    """Every stretch on which words a period apart are equal, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(min_length, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    words = [rng.randrange(3) for _ in range(rng.randint(1, 6))]
    for _ in range(rng.randint(1, 5)):
        words = rng.choice([words * rng.randint(2, 4), words + words[: rng.randint(0, len(words))], [*words, rng.randrange(3)]])[:300]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = rng.randrange(3)
    return words


@pytest.mark.parametrize("min_length", [2, 12])
def test_runs_equal_a_plain_search(min_length):
    rng = random.Random(3)
    texts = [*itertools.product((0, 1), repeat=11), *(repetitive_words(rng) for _ in range(1500))]
    begins = np.cumsum([0] + [len(t) for t in texts])
    block = np.concatenate([np.array(t) + 3 * i for i, t in enumerate(texts)])
    expect = [(s + int(b), n, p) for b, t in zip(begins, texts) for s, n, p in plain_runs(t, min_length)]
    assert [tuple(r) for r in find_runs(block, min_length).tolist()] == expect


def test_runs_of_documents(spark):
    phrase = "buy these cheap watches now"
    texts = {1: f"Hello there.\n{' '.join([phrase] * 4)} buy end", 2: "all words differ here", 3: None, 4: "", 5: "no break " * 12}
    rows = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [tuple(r) for r in rows[1].runs] == [(2, 21, 5)] and rows[1].collapsed == f"Hello there. {phrase} end"
    assert [(rows[i].n_words, rows[i].runs, rows[i].collapsed) for i in (2, 3, 4)] == [(4, [], texts[2]), (0, [], ""), (0, [], "")]
    assert [tuple(r) for r in rows[5].runs] == [(0, 12, 1)] and rows[5].collapsed == "no break"
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def plain_clusters(rows, clusters, rounds):
    points = np.array([[math.floor(64 * x) for x in v] for _, v in rows])
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())[:clusters]
    centroids = points[first].copy()
    for step in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            for c in set(nearest.tolist()):
                centroids[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    return {i: (int(c), int(d)) for (i, _), c, d in zip(rows, nearest, distances.min(axis=1))}, centroids.tolist()


@pytest.mark.parametrize("n", [3, 400])
def test_clusters_equal_a_plain_search(spark, n):
    rng = np.random.default_rng(5)
    # Few different values in few dimensions, so that many distances tie.
    rows = [(i, v) for i, v in enumerate((rng.integers(-3, 4, (n, 6)) / 4 + 1 / 512).tolist())]
    odd = [(n, None), (n + 1, [1.0] * 5), (n + 2, [None] * 6), (n + 3, [float("nan")] * 6), (n + 4, [float("inf")] * 6), (n + 5, [1e300] * 6)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    assigned, centroids = cluster_vectors(vectors, clusters=8, dimensions=6, axes=2)
    expect, expected_centroids = plain_clusters(rows, 8, 3)
    got = {r.vec_id: r for r in with_inertia(assigned, centroids).collect()}
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == expect and centroids == expected_centroids
    assert {r.inertia for r in got.values()} == {sum(d for _, d in expect.values())}
    assert all(r.cluster_inertia == sum(d for c, d in expect.values() if c == r.cluster) for r in got.values())


def test_no_vectors_no_clusters(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert with_inertia(*cluster_vectors(none)).collect() == []


def plain_segments(weights):
    """Maximal scoring segments by definition: take the heaviest (shortest) one, then go on left and right of it."""

    def split(low, high):
        best = max(((sum(weights[i:j]), i - j, -i, j) for i in range(low, high) for j in range(i + 1, high + 1)), default=(0,))
        if best[0] <= 0:
            return []
        begin, end = -best[2], best[3]
        return [*split(low, begin), (begin, end, best[0]), *split(end, high)]

    return split(0, len(weights))


def test_segments_equal_their_definition():
    rng = random.Random(9)
    for _ in range(400):
        weights = [rng.choice([-7, -4, -2, -1, 1, 3, 5, 8]) + rng.randrange(100) / 1000 for _ in range(rng.randint(0, 14))]
        sums = [0.0, *itertools.accumulate(weights)]
        pieces = [(i, i + 1, sums[i], sums[i + 1]) for i, w in enumerate(weights) if w > 0]
        got = maximal_segments(pieces)
        assert [(b, e) for b, e, _ in got] == [(b, e) for b, e, _ in plain_segments(weights)]
        assert [w for *_, w in got] == pytest.approx([w for *_, w in plain_segments(weights)])


def test_passages_name_their_place():
    model = PassageModel({"awful": 9.0, "people": 1.0, "kind": -9.0}, other=-0.5, rate=0.001)
    text = "You are AWFUL, awful people; kind İ words follow."
    score, passages = model.judge(text)
    assert [(text[b:e], w) for b, e, w in passages] == [("AWFUL, awful people", 19.0)] and score > 0.99


def test_toxicity_on_held_out_documents(spark, small):
    folder = small.replace("sf0.001", "sf0.1")
    scored = queries.toxicity_scores(spark, folder).filter("held_out").select("doc_id", "predicted")
    rows = scored.join(queries.table(spark, folder, "labels"), "doc_id").groupBy("toxic", "predicted").count().collect()
    counts = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.9
    assert counts[0, 0] / (counts[0, 0] + counts.get((0, 1), 0)) > 0.99


def test_toxicity_without_both_classes(spark):
    # The texts are made up for the test.
    docs = spark.createDataFrame([(1, "some words", "a"), (2, None, "b"), (2, None, "b"), (3, "", "c")], "doc_id long, text string, score string")
    clean = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for labels in (clean, clean.limit(0)):
        rows = score_toxicity(docs, labels).collect()
        assert sorted(r.doc_id for r in rows) == [1, 2, 2, 3] and len({r.score for r in rows}) == 1 and {len(r.passages) for r in rows} == {0}
    assert score_toxicity(docs.limit(0), clean).collect() == []
