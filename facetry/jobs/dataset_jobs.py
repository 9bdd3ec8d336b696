"""Dataset transforms, derived display columns, keys and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.functions.text import annotation_link, labelled_link, measurement_text
from facetry.jobs.common import definitions, table
from facetry.operators.checks import check_key, missing_parent_counts
from facetry.operators.derive import allowlist_semi_join as _semi_join
from facetry.plans.release import build_release as _build_release
from facetry.plans.transform import transform_all, transform_dataset, write_dataset, write_datasets
from facetry.sources.tables import publish_tables as _publish
from facetry.workspace import new_work_dir

# Phenotype rows whose biosample is on the allowlist (each row once per match).
ALLOWLISTED_PHENOTYPE_SQL = """
SELECT * FROM phenotype
WHERE BioSample_ID IN (SELECT biosample_id FROM biosample_allowlist)
"""

# Gene ids held by several rows, and the count of rows without an id.
REPEATED_GENE_IDS_SQL = """
SELECT id AS key_value, count(*) AS row_count FROM genes
GROUP BY id HAVING count(*) > 1 OR id IS NULL
"""

# Phenotype assemblies without any genotype prediction.
UNPREDICTED_ASSEMBLIES_SQL = """
SELECT assembly_ID AS missing_value, count(*) AS row_count FROM phenotype p
WHERE assembly_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM genotype g WHERE g.assembly_ID = p.assembly_ID)
GROUP BY assembly_ID
"""

# Display measurement: sign, value and unit, nulls as empty text, outer
# spaces (U+0020 only) removed.
MEASUREMENT_TEXT_SQL = """
SELECT measurement_sign, measurement, measurement_units,
       trim(concat_ws('', measurement_sign, ' ', measurement, ' ', measurement_units), ' ') AS gen_measurement
FROM phenotype
"""

# Evidence accession and link packed into one labelled-link cell.
EVIDENCE_LINK_SQL = """
SELECT id, concat_ws('|', evidence_accession, evidence_link) AS gen_evidence_accession FROM genotype
"""

# Sharded annotation download link of each assembly.
ANNOTATION_LINK_SQL = """
SELECT assembly_ID,
       'Annotation|https://files.example.org/genomes/' ||
       CASE WHEN starts_with(assembly_ID, 'ERZ')
            THEN concat_ws('/', substr(assembly_ID, 1, 3), substr(assembly_ID, 4, 3), substr(assembly_ID, 7, 3), assembly_ID)
            ELSE concat_ws('/', substr(assembly_ID, 1, 3), substr(assembly_ID, 5, 3), substr(assembly_ID, 8, 3), assembly_ID)
       END AS gen_annotation_link
FROM (SELECT DISTINCT assembly_ID FROM genotype WHERE assembly_ID IS NOT NULL)
"""

# The phenotype dataset of a release: every row plus the display columns.
PHENOTYPE_DATASET_SQL = """
SELECT *,
       trim(concat_ws('', measurement_sign, ' ', measurement, ' ', measurement_units), ' ') AS gen_measurement,
       concat_ws('|', antibiotic_ontology, antibiotic_ontology_link) AS gen_antibiotic_ontology
FROM phenotype
"""

# The genotype dataset: allowlisted rows plus evidence, ontology and
# annotation-download columns.
GENOTYPE_DATASET_SQL = """
SELECT *,
       concat_ws('|', antibiotic_ontology, antibiotic_ontology_link) AS gen_antibiotic_ontology,
       concat_ws('|', evidence_accession, evidence_link) AS gen_evidence_accession,
       'Annotation|https://files.example.org/genomes/' ||
       CASE WHEN assembly_ID IS NULL THEN ''
            WHEN starts_with(assembly_ID, 'ERZ')
            THEN concat_ws('/', substr(assembly_ID, 1, 3), substr(assembly_ID, 4, 3), substr(assembly_ID, 7, 3), assembly_ID)
            ELSE concat_ws('/', substr(assembly_ID, 1, 3), substr(assembly_ID, 5, 3), substr(assembly_ID, 8, 3), assembly_ID)
       END AS gen_annotation_link
FROM genotype
WHERE BioSample_ID IN (SELECT biosample_id FROM biosample_allowlist)
"""

# The genes dataset: every row plus its location text.
GENES_DATASET_SQL = """
SELECT *,
       concat_ws('', region, ':', CAST(region_start AS VARCHAR), '-', CAST(region_end AS VARCHAR), ':', strand) AS gen_location
FROM genes
"""


def _release_counts_sql() -> str:
    from facetry.jobs.catalog_jobs import (
        FILTER_GROUP_TABLE_SQL,
        VIEW_COLUMN_TABLE_SQL,
        VIEW_FILTER_TABLE_SQL,
        VIEW_TABLE_SQL,
    )
    from facetry.jobs.facet_jobs import ALL_VIEW_FACETS_SQL

    counted = {
        "phenotype": "SELECT * FROM phenotype",
        "genotype": "SELECT * FROM genotype WHERE BioSample_ID IN (SELECT biosample_id FROM biosample_allowlist)",
        "genes": "SELECT * FROM genes",
        "view": VIEW_TABLE_SQL,
        "view_filter_group": FILTER_GROUP_TABLE_SQL,
        "view_filter": VIEW_FILTER_TABLE_SQL,
        "view_filter_value": ALL_VIEW_FACETS_SQL,
        "view_column": VIEW_COLUMN_TABLE_SQL,
        "release": "SELECT 1",
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in counted.items()
    )


# Tables of a release with their row counts.
RELEASE_TABLE_COUNTS_SQL = _release_counts_sql()

# The datasets of a release with their row and column counts.
PUBLISHED_TABLES_SQL = """
WITH cols AS (
  SELECT table_name, count(*) AS n FROM information_schema.columns GROUP BY table_name
),
derived AS (
  SELECT name, len(create_columns) AS n FROM dataset_defs
)
SELECT t.table_name, t.row_count, CAST(c.n + d.n AS INTEGER) AS column_count
FROM (
  SELECT 'phenotype' AS table_name, (SELECT count(*) FROM phenotype) AS row_count
  UNION ALL
  SELECT 'genotype', (SELECT count(*) FROM genotype WHERE BioSample_ID IN (SELECT biosample_id FROM biosample_allowlist))
  UNION ALL
  SELECT 'genes', (SELECT count(*) FROM genes)
) t
JOIN cols c ON c.table_name = t.table_name
JOIN derived d ON d.name = t.table_name
"""


def allowlist_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Phenotype rows whose biosample is on the curated allowlist."""
    return _semi_join(table(spark, folder, "phenotype"), table(spark, folder, "biosample_allowlist"), "BioSample_ID")


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gene ids held by more than one row, and rows without an id."""
    return check_key(table(spark, folder, "genes"), "id")


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Phenotype assemblies with no genotype predictions, with row counts."""
    return missing_parent_counts(
        table(spark, folder, "phenotype"), "assembly_ID", table(spark, folder, "genotype"), "assembly_ID"
    )


def concat_measurement(spark: SparkSession, folder: str) -> DataFrame:
    """Display measurement of every phenotype row."""
    p = table(spark, folder, "phenotype")
    return p.select(
        "measurement_sign",
        "measurement",
        "measurement_units",
        measurement_text("measurement_sign", "measurement", "measurement_units").alias("gen_measurement"),
    )


def concat_labelled_link(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence accession and link of every genotype row in one cell."""
    g = table(spark, folder, "genotype")
    return g.select("id", labelled_link("evidence_accession", "evidence_link").alias("gen_evidence_accession"))


def sharded_path(spark: SparkSession, folder: str) -> DataFrame:
    """Annotation download link of every distinct assembly.

    Distinct accessions are taken first (a partial aggregation per task),
    so the link is built once per assembly rather than once per row.
    """
    g = table(spark, folder, "genotype")
    ids = g.select("assembly_ID").where(F.col("assembly_ID").isNotNull()).distinct()
    return ids.select("assembly_ID", annotation_link(F.col("assembly_ID")).alias("gen_annotation_link"))


def _transform_and_write(spark: SparkSession, folder: str, name: str) -> DataFrame:
    defs = definitions(spark, folder)
    out = f"{new_work_dir(spark, 'datasets')}/{name}"
    return write_dataset(spark, defs, name, transform_dataset(spark, defs, name), out)


def transform_phenotype(spark: SparkSession, folder: str) -> DataFrame:
    """The phenotype dataset, written as zstd Parquet and read back."""
    return _transform_and_write(spark, folder, "phenotype")


def transform_genotype(spark: SparkSession, folder: str) -> DataFrame:
    """The genotype dataset (allowlisted rows), written and read back."""
    return _transform_and_write(spark, folder, "genotype")


def transform_genes(spark: SparkSession, folder: str) -> DataFrame:
    """The genes dataset, written and read back."""
    return _transform_and_write(spark, folder, "genes")


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write every dataset, register each under its name, report the tables."""
    defs = definitions(spark, folder)
    work = new_work_dir(spark, "published")
    write_datasets(spark, defs, transform_all(spark, defs), work)
    paths = {d.name: f"{work}/{d.name}" for d in defs.ordered_datasets()}
    database = "facetry_" + work.rsplit("-", 1)[-1]
    return _publish(spark, paths, database=database)


def build_release(spark: SparkSession, folder: str) -> DataFrame:
    """Build a whole release into a new target and report its tables."""
    defs = definitions(spark, folder)
    target = new_work_dir(spark, "release")
    return _build_release(spark, defs, target, database="facetry_" + target.rsplit("-", 1)[-1])


def replace_release(spark: SparkSession, folder: str) -> DataFrame:
    """Build a release, then rebuild it in place with replacement requested.

    Readers of the target see the first release until the second one is
    complete; the report describes the new release.
    """
    defs = definitions(spark, folder)
    target = new_work_dir(spark, "release")
    _build_release(spark, defs, target)
    return _build_release(spark, defs, target, replace=True)
