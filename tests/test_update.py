"""An updated release against a complete build over the same delivery."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from facetry.jobs.common import definitions, table
from facetry.plans.transform import write_dataset
from facetry.plans.update import changed_rows, count_changes, update_release

ROW_KEYS = {"phenotype": "submission_id"}


def bag(df, *without):
    """Rows with the number of their copies."""
    return Counter(str(r) for r in df.drop(*without).collect())


def previous(spark, folder):
    return {"phenotype": table(spark, folder, "previous_phenotype"), "genotype": table(spark, folder, "previous_genotype"), "genes": table(spark, folder, "previous_genes")}


def test_changes_count_copies_and_tell_nulls_apart(spark):
    # Made-up rows: copies, and values that differ only in where a null or a list element stands.
    schema = "a string, b string, l array<int>, t array<timestamp>"
    early, late = dt.datetime(2026, 1, 1, 0, 0, 0, 1), dt.datetime(2026, 1, 1, 0, 0, 0, 2)
    old = [("x", None, [1, None], None), ("c", "c", [], None), ("c", "c", [], None), ("same", None, None, [early]), ("gone", "", [2, 1], None)]
    new = [(None, "x", [None, 1], None), ("c", "c", [], None), ("same", None, None, [late]), ("gone", None, [2, 1], None), ("n", "n", None, None), ("n", "n", None, None)]
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    before, after = bag(old), bag(new)
    assert count_changes(changed_rows(new, old)) == ((after - before).total(), (before - after).total()) == (5, 4)
    assert count_changes(changed_rows(old, old)) == (0, 0)


@pytest.fixture()
def many_files(spark):
    """Keep Spark from joining the small files of these tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_files_hold_ranges_of_locations(spark, small, scratch, many_files):
    genes = write_dataset(spark, definitions(spark, small), "genes", table(spark, small, "genes"), os.path.join(scratch, "genes"))
    ends = [F.min(F.struct("region", "region_start")).alias("first"), F.max(F.struct("region", "region_start")).alias("last")]
    files = sorted((tuple(r["first"]), tuple(r["last"])) for r in genes.groupBy("_metadata.file_path").agg(*ends).collect())
    assert len(files) > 4 and all(before[1] < after[0] for before, after in zip(files, files[1:]))
