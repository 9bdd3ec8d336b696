"""Comparing two deliveries of a dataset, and joining tests to predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dataset_diff(current: DataFrame, previous: DataFrame, key: str) -> DataFrame:
    """``row_key, change, changed_columns`` for every key that differs.

    A key only in ``current`` is "added", one only in ``previous`` "removed",
    and one with other values "changed", with the differing columns in table
    order.  Two nulls are equal.  Copies of a row count once.  Both sides are
    shuffled once, on the key.
    """
    columns = [c for c in current.columns if c != key]
    sides = [
        df.groupBy(F.col(key).alias(f"_{side}_key")).agg(F.first(F.struct(*columns)).alias(f"_{side}"))
        for side, df in (("new", current), ("old", previous))
    ]
    joined = sides[0].join(sides[1], F.col("_new_key") == F.col("_old_key"), "full")
    differing = F.filter(
        F.array(*[F.when(~F.col("_new")[c].eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in columns]), lambda c: c.isNotNull()
    )
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size("_differing") > 0, "changed")
    return (
        joined.withColumn("_differing", differing)
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            F.coalesce("_new_key", "_old_key").cast("string").alias("row_key"),
            "change",
            F.when(F.col("change") == "changed", F.col("_differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        )
    )


#: Columns of the combined dataset, and those of them that come from the laboratory test.
COMBINED_COLUMNS = (
    "antibiotic_name", "resistance_phenotype", "gen_measurement", "BioSample_ID", "assembly_ID", "genus", "species", "organism",
    "taxon_id", "host", "SRA_accession", "laboratory_typing_method", "platform", "ast_standard", "gen_antibiotic_ontology", "region",
    "region_start", "region_end", "strand", "id", "gene_symbol", "amr_element_symbol", "element_type", "element_subtype", "class",
    "subclass", "gen_evidence_accession", "evidence_type", "evidence_description", "gen_annotation_link",
)
TEST_COLUMNS = (
    "antibiotic_name", "resistance_phenotype", "gen_measurement", "host", "SRA_accession", "laboratory_typing_method", "platform", "ast_standard",
)


def latest_tests(tests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``_test``, the chosen columns of the latest test of each sample and antibiotic.

    Latest is by ``last_modified``, then by ``submission_id``.  It is found by
    aggregation, so a sample with very many tests is reduced in every task
    before the shuffle.
    """
    return (
        tests.where(F.col("BioSample_ID").isNotNull() & F.col("antibiotic_ontology").isNotNull())
        .groupBy("BioSample_ID", "antibiotic_ontology")
        .agg(F.max_by(F.struct(*columns), F.struct("last_modified", "submission_id")).alias("_test"))
    )


def combine_tests(predictions: DataFrame, tests: DataFrame) -> DataFrame:
    """Each prediction beside the latest test of its sample and antibiotic; those without a test are left out."""
    joined = predictions.join(latest_tests(tests, TEST_COLUMNS), ["BioSample_ID", "antibiotic_ontology"])
    return joined.select(*[F.col("_test")[c].alias(c) if c in TEST_COLUMNS else F.col(c) for c in COMBINED_COLUMNS])
