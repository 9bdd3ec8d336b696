"""Changes between two deliveries, and replayed searches with unusual filter lists."""

from __future__ import annotations

from facetry.jobs import delivery_jobs
from facetry.jobs.common import table
from facetry.plans.deliveries import dataset_diff


def test_diff_names_added_removed_and_changed_rows(spark):
    # Made-up deliveries with copies, nulls and lists.
    schema = "id int, name string, taxa array<int>"
    old = spark.createDataFrame([(1, "a", [1, 2]), (1, "a", [1, 2]), (2, None, None), (3, "c", [1]), (4, "d", None), (6, "x", [None])], schema)
    new = spark.createDataFrame([(1, "a", [1, 2]), (2, "b", None), (3, "c ", [1, 1]), (5, "e", None), (5, "e", None), (6, "x", [None])], schema)
    rows = lambda a, b: sorted((r["row_key"], r["change"], r["changed_columns"]) for r in dataset_diff(a, b, "id").collect())
    assert rows(new, old) == [("2", "changed", ["name"]), ("3", "changed", ["name", "taxa"]), ("4", "removed", []), ("5", "added", [])]
    assert [r[:2] for r in rows(old, new)] == [("2", "changed"), ("3", "changed"), ("4", "added"), ("5", "removed")]
    assert rows(new, new) == []


def test_release_diff_covers_every_dataset(spark, small):
    diff = delivery_jobs.release_diff(spark, small)
    assert diff.columns == ["dataset", "row_key", "change", "changed_columns"]
    assert {r["dataset"] for r in diff.select("dataset").distinct().collect()} == {"phenotype", "genotype", "genes"}
    assert diff.groupBy("dataset", "row_key").count().where("count > 1").count() == 0
