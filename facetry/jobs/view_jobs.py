"""Projected, sorted, paged and rendered views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.functions.links import array_links, labelled_link_parts, link, link_url
from facetry.functions.text import labelled_link
from facetry.jobs.common import definitions, table
from facetry.operators import filters
from facetry.operators.views import check_sortable, page, project_view, sort_order, view_columns
from facetry.plans.transform import transform_dataset

# Assembly links of genotype rows.
ASSEMBLY_LINKS_SQL = """
SELECT id, assembly_ID AS text, replace('https://sequences.example.org/view/{}', '{}', assembly_ID) AS url
FROM genotype
"""

# One link per non-empty publication id of each gene.
PUBLICATION_LINKS_SQL = """
SELECT id, CAST(row_number() OVER (PARTITION BY rid ORDER BY pos) AS INTEGER) AS position,
       piece AS text, replace('https://papers.example.org/id/{}', '{}', piece) AS url
FROM (
  SELECT rid, id, pos, piece
  FROM (SELECT row_number() OVER () AS rid, id, publications FROM genes) g,
       LATERAL (SELECT generate_subscripts(string_split(publications, ';'), 1) AS pos,
                       unnest(string_split(publications, ';')) AS piece)
  WHERE piece <> ''
)
"""

# Ontology labelled-link cells split into text and target.
ONTOLOGY_LINK_PARTS_SQL = """
SELECT id,
       CASE WHEN strpos(cell, '|') > 0 THEN substr(cell, 1, strpos(cell, '|') - 1) ELSE cell END AS text,
       CASE WHEN strpos(cell, '|') > 0 THEN substr(cell, strpos(cell, '|') + 1) END AS url
FROM (SELECT id, concat_ws('|', antibiotic_ontology, antibiotic_ontology_link) AS cell FROM genotype)
"""

# All phenotype rows with the visible columns of the phenotypes view.
PHENOTYPE_VIEW_SQL = """
SELECT antibiotic_name, resistance_phenotype,
       trim(concat_ws('', measurement_sign, ' ', measurement, ' ', measurement_units), ' ') AS gen_measurement,
       BioSample_ID, assembly_ID, genus, species, collection_year, country,
       concat_ws('|', antibiotic_ontology, antibiotic_ontology_link) AS gen_antibiotic_ontology,
       SRA_accession, organism, host, ast_standard, laboratory_typing_method, platform,
       isolation_source_category, geographical_subregion, database, last_modified
FROM phenotype
"""

# Rows 101-150 of allowlisted genotypes by region_start descending, then id.
GENOTYPE_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY region_start DESC NULLS LAST, id ASC) AS INTEGER) AS rank,
         id, BioSample_ID, region, region_start
  FROM genotype WHERE BioSample_ID IN (SELECT biosample_id FROM biosample_allowlist)
) WHERE rank BETWEEN 101 AND 150
"""

# Rows 26-50 of allowlisted bla genes on contig_1 up to 5,500,000 by
# region_start, with their links rendered.
GENOTYPE_VIEW_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY region_start ASC NULLS LAST, id ASC) AS INTEGER) AS rank,
         id, assembly_ID,
         replace('https://sequences.example.org/view/{}', '{}', assembly_ID) AS assembly_url,
         gene_symbol, region_start,
         CASE WHEN strpos(ev, '|') > 0 THEN substr(ev, 1, strpos(ev, '|') - 1) ELSE ev END AS evidence_text,
         CASE WHEN strpos(ev, '|') > 0 THEN substr(ev, strpos(ev, '|') + 1) END AS evidence_url,
         CASE WHEN strpos(al, '|') > 0 THEN substr(al, strpos(al, '|') + 1) END AS annotation_url
  FROM (
    SELECT *, concat_ws('|', evidence_accession, evidence_link) AS ev,
           'Annotation|https://files.example.org/genomes/' ||
           CASE WHEN assembly_ID IS NULL THEN ''
                WHEN starts_with(assembly_ID, 'ERZ')
                THEN concat_ws('/', substr(assembly_ID, 1, 3), substr(assembly_ID, 4, 3), substr(assembly_ID, 7, 3), assembly_ID)
                ELSE concat_ws('/', substr(assembly_ID, 1, 3), substr(assembly_ID, 5, 3), substr(assembly_ID, 8, 3), assembly_ID)
           END AS al
    FROM genotype
    WHERE BioSample_ID IN (SELECT biosample_id FROM biosample_allowlist)
      AND starts_with(gene_symbol, 'bla')
      AND region = 'contig_1' AND region_start <= 5500000 AND region_end >= 1
  )
) WHERE rank BETWEEN 26 AND 50
"""


def _column(defs, view_id: str, df: DataFrame, name: str):
    return {c.name: c for c in view_columns(defs, view_id, df.columns)}[name]


def project_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every phenotype row with the phenotypes view's visible columns."""
    defs = definitions(spark, folder)
    df = transform_dataset(spark, defs, "phenotype")
    return project_view(df, view_columns(defs, "phenotypes", df.columns))


def sort_view(spark: SparkSession, folder: str) -> DataFrame:
    """Rows 101-150 of the genotypes view by region_start descending."""
    defs = definitions(spark, folder)
    df = transform_dataset(spark, defs, "genotype")
    check_sortable(view_columns(defs, "genotypes", df.columns), "region_start")
    order = sort_order("region_start", True, "id")
    rows = page(df.select("id", "BioSample_ID", "region", "region_start"), order, offset=100, size=50)
    return rows.select("rank", "id", "BioSample_ID", "region", "region_start")


def render_link(spark: SparkSession, folder: str) -> DataFrame:
    """Assembly column of genotype rows rendered as links."""
    defs = definitions(spark, folder)
    g = table(spark, folder, "genotype")
    col = _column(defs, "genotypes", g, "assembly_ID")
    rendered = link(F.col("assembly_ID"), col.url)
    return g.select("id", rendered["text"].alias("text"), rendered["url"].alias("url"))


def render_array_link(spark: SparkSession, folder: str) -> DataFrame:
    """One link per non-empty publication id of each gene."""
    defs = definitions(spark, folder)
    g = table(spark, folder, "genes")
    col = _column(defs, "genes", g, "publications")
    pieces = g.select("id", F.posexplode(array_links(F.col("publications"), col.delimiter, col.url)).alias("pos", "l"))
    return pieces.select(
        "id", (F.col("pos") + 1).cast("int").alias("position"), F.col("l.text").alias("text"), F.col("l.url").alias("url")
    )


def render_labelled_link(spark: SparkSession, folder: str) -> DataFrame:
    """Ontology labelled-link cells of genotype rows split into text and URL."""
    g = table(spark, folder, "genotype")
    parts = labelled_link_parts(labelled_link("antibiotic_ontology", "antibiotic_ontology_link"))
    return g.select("id", parts["text"].alias("text"), parts["url"].alias("url"))


def view_page(spark: SparkSession, folder: str) -> DataFrame:
    """One rendered page of the genotypes view: bla genes on contig_1."""
    defs = definitions(spark, folder)
    df = transform_dataset(spark, defs, "genotype")
    columns = {c.name: c for c in view_columns(defs, "genotypes", df.columns)}
    placed = {f.id: f for f in defs.view_filters("genotypes")}
    cond = filters.request_predicate(spark, df, placed["gene_symbol_prefix"], ["bla"]) & filters.request_predicate(
        spark, df, placed["contig_location"], ["contig_1:1-5500000"]
    )
    check_sortable(list(columns.values()), "region_start")
    order = sort_order("region_start", False, "id")
    rows = page(
        df.where(cond).select(
            "id", "assembly_ID", "gene_symbol", "region_start", "gen_evidence_accession", "gen_annotation_link"
        ),
        order,
        offset=25,
        size=25,
    )
    evidence = labelled_link_parts(F.col("gen_evidence_accession"))
    annotation = labelled_link_parts(F.col("gen_annotation_link"))
    return rows.select(
        "rank",
        "id",
        "assembly_ID",
        link_url(F.col("assembly_ID"), columns["assembly_ID"].url).alias("assembly_url"),
        "gene_symbol",
        "region_start",
        evidence["text"].alias("evidence_text"),
        evidence["url"].alias("evidence_url"),
        annotation["url"].alias("annotation_url"),
    )
