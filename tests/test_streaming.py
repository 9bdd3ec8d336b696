"""Streaming upkeep: stops and restarts neither lose nor double rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from facetry.jobs.common import table
from facetry.operators.facets import FacetSpec
from facetry.streaming.corrected_dataset import CorrectedDataset, stream_corrections


def _land(spark, small, landing, part, parts):
    """Write one slice of the phenotype table into the landing folder."""
    p = table(spark, small, "phenotype").withColumn("_slice", F.abs(F.hash(*table(spark, small, "phenotype").columns)) % parts)
    p.where(F.col("_slice") == part).drop("_slice").write.mode("append").parquet(landing)


def test_corrections_rewrite_only_their_ranges(spark, scratch):
    # Made-up rows: key, version and a value with a facet.
    rows = lambda *values: spark.createDataFrame(values, "id long, version int, kind string")
    dataset = CorrectedDataset(spark, f"{scratch}/d", "id", "version", [FacetSpec("kind", "kind", "upper(kind)")], range_keys=10)
    content = lambda: {tuple(r) for r in dataset.read().collect()}
    counts = lambda: {(r.value, r.label): r.row_count for r in dataset.facet_counts().collect()}
    dataset.merge(rows((1, 5, "a"), (2, 5, "a"), (11, 5, "b"), (21, 5, None)))
    before = dataset._state().folders
    # Newer, equal, older and repeated versions, a new key, and the last row of "b" gone.
    corrections = rows((1, 6, "c"), (2, 4, "x"), (11, 5, "a"), (11, 5, "a"), (12, 1, "c"))
    for _ in range(2):
        dataset.merge(corrections)
        assert content() == {(1, 6, "c"), (2, 5, "a"), (11, 5, "a"), (12, 1, "c"), (21, 5, None)}
        assert counts() == {("c", "C"): 2, ("a", "A"): 2}
    assert {r for r, f in dataset._state().folders.items() if before.get(r) == f} == {2}
    dataset.merge(corrections.limit(0))
    assert len(content()) == 5


def test_corrections_stream_on_after_a_stop(spark, scratch):
    landing, dataset = f"{scratch}/landing", CorrectedDataset(spark, f"{scratch}/d", "id", "version", range_keys=100)
    for version in (1, 2):
        spark.range(150).selectExpr("id", f"CAST({version} AS INT) AS version").write.mode("append").parquet(landing)
        arriving = spark.readStream.schema("id long, version int").option("maxFilesPerTrigger", 3).parquet(landing)
        for _ in range(2):
            stream_corrections(arriving, dataset, f"{scratch}/checkpoint").awaitTermination()
        assert {tuple(r) for r in dataset.read().collect()} == {(i, version) for i in range(150)}
