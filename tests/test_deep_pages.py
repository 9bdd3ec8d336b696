"""Deep pages hold the same rows as a full sort, and gather few rows before them."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from facetry.operators import deep_pages

ROWS = 3000


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    values = [
        (i, rng.choice([None, float("nan"), float("inf"), -0.5, 1e-9, *range(20)]) if i % 2 else rng.random(), rng.choice([None, "", "a", "b", "B"]), dt.datetime(2024, 1, 1) + dt.timedelta(microseconds=rng.randrange(10**9)))
        for i in range(ROWS)
    ]
    values = [(i, None if x is None else float(x), s, t) for i, x, s, t in values]
    rng.shuffle(values)
    return spark.createDataFrame(values, "id int, number double, word string, seen timestamp_ntz").repartition(6).cache()


@pytest.mark.parametrize("column,descending", [("number", False), ("number", True), ("word", True), ("seen", False), (None, False), ("id", True)])
def test_pages_equal_a_full_sort(rows, monkeypatch, column, descending):
    gathered = []
    plain = deep_pages.page
    monkeypatch.setattr(deep_pages, "page", lambda df, order, offset, *rest: gathered.append(offset) or plain(df, order, offset, *rest))
    expected = [r.id for r in rows.orderBy(*deep_pages.sort_order(column, descending, "id")).collect()]
    for offset in (1700, ROWS - 5):
        got = deep_pages.deep_page(rows, column, descending, "id", offset, 20, gathered=100).orderBy("rank").collect()
        assert [(r.rank, r.id) for r in got] == list(enumerate(expected, 1))[offset : offset + 20]
    assert max(gathered) <= 100


def test_past_the_end_and_all_rows_equal(rows):
    assert deep_pages.deep_page(rows, "word", False, "id", 2 * ROWS, 20, gathered=100).collect() == []
    same = rows.selectExpr("1 AS id", "'x' AS word")
    got = deep_pages.deep_page(same, "word", False, "id", 2000, 3, gathered=100).collect()
    assert sorted(r.rank for r in got) == [2001, 2002, 2003]
