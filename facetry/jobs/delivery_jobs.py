"""Jobs over successive deliveries of the phenotype, genotype and genes tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.jobs.common import definitions, table
from facetry.jobs.dataset_jobs import GENOTYPE_DATASET_SQL
from facetry.operators.derive import allowlist_semi_join
from facetry.operators.facets import FacetSpec, rank_facets
from facetry.plans.deliveries import combine_tests, dataset_diff
from facetry.plans.facets import attach_view_filter_ids, facet_specs
from facetry.plans.release import build_release
from facetry.plans.transform import transform_dataset
from facetry.plans.update import update_release as _update_release
from facetry.sources.writers import write_parquet_zstd
from facetry.streaming.corrected_dataset import CorrectedDataset, stream_corrections
from facetry.streaming.phenotype_stream import read_arriving
from facetry.workspace import join_path, new_work_dir

_log = logging.getLogger(__name__)

# Published predictions beside the latest test of the same sample and antibiotic.
COMBINED_DATASET_SQL = f"""
WITH latest AS (
  SELECT *, trim(concat_ws('', measurement_sign, ' ', measurement, ' ', measurement_units), ' ') AS gen_measurement
  FROM phenotype_submissions
  QUALIFY row_number() OVER (PARTITION BY BioSample_ID, antibiotic_ontology ORDER BY last_modified DESC, submission_id DESC) = 1
)
SELECT t.antibiotic_name, t.resistance_phenotype, t.gen_measurement, g.BioSample_ID, g.assembly_ID, g.genus, g.species, g.organism,
       g.taxon_id, t.host, t.SRA_accession, t.laboratory_typing_method, t.platform, t.ast_standard, g.gen_antibiotic_ontology, g.region,
       g.region_start, g.region_end, g.strand, g.id, g.gene_symbol, g.amr_element_symbol, g.element_type, g.element_subtype, g.class,
       g.subclass, g.gen_evidence_accession, g.evidence_type, g.evidence_description, g.gen_annotation_link
FROM ({GENOTYPE_DATASET_SQL}) g
JOIN latest t ON t.BioSample_ID = g.BioSample_ID AND t.antibiotic_ontology = g.antibiotic_ontology
"""

# The latest version of every submission, with its display columns.
LATEST_SUBMISSIONS_SQL = """
SELECT * EXCLUDE (delivery),
       trim(concat_ws('', measurement_sign, ' ', measurement, ' ', measurement_units), ' ') AS gen_measurement,
       concat_ws('|', antibiotic_ontology, antibiotic_ontology_link) AS gen_antibiotic_ontology
FROM (SELECT *, 0 AS delivery FROM previous_phenotype UNION ALL SELECT *, 1 FROM phenotype_submissions)
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY last_modified DESC, delivery DESC) = 1
"""


def release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows added, removed and changed in each dataset since the previous delivery.

    Both deliveries of genotype are cut to allowlisted samples first, as a
    release holds them.  The number of changes of each kind is logged.
    """
    allowed = table(spark, folder, "biosample_allowlist")
    published = lambda name: allowlist_semi_join(table(spark, folder, name), allowed, "BioSample_ID")
    diffs = {
        "phenotype": dataset_diff(table(spark, folder, "phenotype_submissions"), table(spark, folder, "previous_phenotype"), "submission_id"),
        "genotype": dataset_diff(published("genotype"), published("previous_genotype"), "id"),
        "genes": dataset_diff(table(spark, folder, "genes"), table(spark, folder, "previous_genes"), "id"),
    }
    parts = [diff.select(F.lit(name).alias("dataset"), "*") for name, diff in diffs.items()]
    path = write_parquet_zstd(parts[0].unionByName(parts[1]).unionByName(parts[2]), f"{new_work_dir(spark, 'release-diff')}/diff")
    diff = spark.read.parquet(path)
    for r in diff.groupBy("dataset", "change").count().orderBy("dataset", "change").collect():
        _log.info("%s: %s rows %s", r["dataset"], r["count"], r["change"])
    return diff


def update_release(spark: SparkSession, folder: str) -> DataFrame:
    """Build a release over the previous delivery and bring it up to date with the current one."""
    defs, target = definitions(spark, folder), new_work_dir(spark, "release")
    delivery = lambda **names: {dataset: table(spark, folder, name) for dataset, name in names.items()}
    row_keys = {"phenotype": "submission_id"}
    build_release(spark, defs, target, sources=delivery(phenotype="previous_phenotype", genotype="previous_genotype", genes="previous_genes"), row_keys=row_keys)
    return _update_release(spark, defs, target, sources=delivery(phenotype="phenotype_submissions", genotype="genotype", genes="genes"), row_keys=row_keys)


def combine_phenotype_genotype(spark: SparkSession, folder: str) -> DataFrame:
    """Write the combined dataset: published predictions beside the latest test of the same sample and antibiotic."""
    defs = definitions(spark, folder)
    tests = transform_dataset(spark, defs, "phenotype", source=table(spark, folder, "phenotype_submissions"))
    combined = combine_tests(transform_dataset(spark, defs, "genotype"), tests)
    return spark.read.parquet(write_parquet_zstd(combined, f"{new_work_dir(spark, 'combined')}/combined"))


def stream_phenotype_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stream corrected submissions onto the previous delivery and read the latest version of each."""
    return _corrected_phenotype(spark, folder, definitions(spark, folder)).read()


def stream_corrected_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Facet lists and row counts of the phenotypes view after a stream of corrected submissions."""
    defs = definitions(spark, folder)
    dataset = _corrected_phenotype(spark, folder, defs, facet_specs(spark, defs, "phenotype", "phenotypes"))
    return attach_view_filter_ids(spark, defs, rank_facets(dataset.facet_counts()), "phenotypes", more=["row_count"])


def _corrected_phenotype(spark: SparkSession, folder: str, defs: Definitions, facets: Sequence[FacetSpec] = ()) -> CorrectedDataset:
    """The previous delivery as a dataset in the work folder, with all submissions streamed into it."""
    work = new_work_dir(spark, "corrections")
    dataset = CorrectedDataset(spark, f"{work}/phenotype", "submission_id", "last_modified", facets)
    dataset.merge(transform_dataset(spark, defs, "phenotype", source=table(spark, folder, "previous_phenotype")))
    arriving = read_arriving(spark, join_path(folder, "phenotype_submissions*.parquet"))
    stream_corrections(transform_dataset(spark, defs, "phenotype", source=arriving), dataset, f"{work}/_checkpoint").awaitTermination()
    return dataset
