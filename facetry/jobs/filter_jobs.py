"""Single filters and multi-filter view requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetry.definitions import FilterDef, QueryColumns
from facetry.jobs.common import LOCATION_PATTERN, definitions, table
from facetry.operators import filters
from facetry.operators.views import project_view, view_columns
from facetry.plans.transform import transform_dataset

# Location roles of the genes and genotype tables.
LOCATION_ROLES = QueryColumns(region="region", start="region_start", end="region_end", strand="strand", bin="_bin")


def _location_filter(filter_id: str) -> FilterDef:
    return FilterDef(
        id=filter_id, label=filter_id, position=0, type="location", query_columns=LOCATION_ROLES, regex=LOCATION_PATTERN
    )


# Genotype rows of element type AMR.
AMR_ELEMENTS_SQL = "SELECT * FROM genotype WHERE element_type = 'AMR'"

# Genotype rows whose gene symbol starts with aac(6').
AAC6_GENES_SQL = "SELECT * FROM genotype WHERE starts_with(gene_symbol, 'aac(6'')')"

# Phenotype rows of five requested biosamples.
REQUESTED_BIOSAMPLES_SQL = """
SELECT * FROM phenotype
WHERE BioSample_ID IN ('SAMN00000007', 'SAMN10000003', 'SAMEA010000003', 'SAMD10000003', 'samn10000004')
"""

# Phenotype rows collected in 1946 or 2019.
PICKED_YEARS_SQL = "SELECT * FROM phenotype WHERE collection_year IN (1946, 2019)"

# Gene rows descending from taxon 40674.
TAXON_40674_GENES_SQL = "SELECT * FROM genes WHERE list_contains(taxonomy_ancestor, 40674)"

# Phenotype rows with a measurement from 1 to 16.
MIC_1_TO_16_SQL = """
SELECT * FROM phenotype
WHERE regexp_matches(trim(measurement), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
  AND TRY_CAST(trim(measurement) AS DOUBLE) BETWEEN 1 AND 16
"""

# Gene rows on region 1 overlapping 10,000,000-20,000,000.
GENES_CHR1_10M_20M_SQL = """
SELECT * FROM genes WHERE region = '1' AND region_start <= 20000000 AND region_end >= 10000000
"""

# Genotype rows on contig_1, strand +, overlapping 1-2,000,000.
CONTIG1_PLUS_SQL = """
SELECT * FROM genotype
WHERE region = 'contig_1' AND region_start <= 2000000 AND region_end >= 1 AND strand = '+'
"""

# Gene rows on region 2B overlapping 400,000,000-700,000,000.
GENES_2B_ACROSS_2POW29_SQL = """
SELECT * FROM genes WHERE region = '2B' AND region_start <= 700000000 AND region_end >= 400000000
"""

# The phenotypes view request: two antibiotic spellings, one species, a
# measurement from 1 to 16 and two countries.
PHENOTYPE_VIEW_REQUEST_SQL = """
SELECT antibiotic_name, resistance_phenotype,
       trim(concat_ws('', measurement_sign, ' ', measurement, ' ', measurement_units), ' ') AS gen_measurement,
       BioSample_ID, assembly_ID, genus, species, collection_year, country,
       concat_ws('|', antibiotic_ontology, antibiotic_ontology_link) AS gen_antibiotic_ontology,
       SRA_accession, organism, host, ast_standard, laboratory_typing_method, platform,
       isolation_source_category, geographical_subregion, database, last_modified
FROM phenotype
WHERE antibiotic_name IN ('ciprofloxacin', 'Ciprofloxacin')
  AND species = 'Escherichia coli'
  AND regexp_matches(trim(measurement), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
  AND TRY_CAST(trim(measurement) AS DOUBLE) BETWEEN 1 AND 16
  AND country IN ('Côte d''Ivoire', 'Perú')
"""

# The genes view request: taxon 9606, at least 2 transcripts, region 1
# overlapping 1-536,870,912.
GENES_VIEW_REQUEST_SQL = """
SELECT id, species, genome_accession,
       concat_ws('', region, ':', CAST(region_start AS VARCHAR), '-', CAST(region_end AS VARCHAR), ':', strand) AS gen_location,
       biotype, transcript_count, publications, region, region_start, region_end, strand
FROM genes
WHERE list_contains(taxonomy_ancestor, 9606)
  AND transcript_count >= 2
  AND region = '1' AND region_start <= 536870912 AND region_end >= 1
"""


def filter_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Genotype rows whose element type is exactly "AMR"."""
    g = table(spark, folder, "genotype")
    return g.where(filters.exact(F.col("element_type"), "AMR"))


def filter_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Genotype rows whose gene symbol starts with "aac(6')", taken literally."""
    g = table(spark, folder, "genotype")
    return g.where(filters.prefix(F.col("gene_symbol"), "aac(6')"))


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Phenotype rows of any of five requested biosamples."""
    p = table(spark, folder, "phenotype")
    ids = ["SAMN00000007", "SAMN10000003", "SAMEA010000003", "SAMD10000003", "samn10000004"]
    return p.where(filters.any_of(F.col("BioSample_ID"), ids))


def filter_select_list(spark: SparkSession, folder: str) -> DataFrame:
    """Phenotype rows whose collection year was picked from its facet."""
    p = table(spark, folder, "phenotype")
    picked = ["1946", "2019", "20x9"]
    return p.where(filters.any_of(F.col("collection_year"), picked, p.schema["collection_year"].dataType))


def filter_list_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Gene rows whose taxonomy ancestors include 40674."""
    g = table(spark, folder, "genes")
    element = g.schema["taxonomy_ancestor"].dataType.elementType
    return g.where(filters.list_contains(F.col("taxonomy_ancestor"), 40674, element))


def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    """Phenotype rows whose measurement reads as a number from 1 to 16."""
    p = table(spark, folder, "phenotype")
    return p.where(filters.in_range(F.col("measurement"), T.StringType(), 1.0, 16.0))


def _location(spark: SparkSession, df: DataFrame, text: str, use_bins: bool) -> DataFrame:
    flt = _location_filter("location")
    return df.where(filters.request_predicate(spark, df, flt, [text], use_bins=use_bins))


def filter_location(spark: SparkSession, folder: str) -> DataFrame:
    """Gene rows on region 1 overlapping 10,000,000-20,000,000."""
    return _location(spark, table(spark, folder, "genes"), "1:10000000-20000000", use_bins=False)


def filter_location_strand(spark: SparkSession, folder: str) -> DataFrame:
    """Genotype rows on contig_1, strand +, overlapping 1-2,000,000."""
    return _location(spark, table(spark, folder, "genotype"), "contig_1:1-2000000:+", use_bins=False)


def filter_location_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Gene rows on 2B overlapping 400,000,000-700,000,000, through the bins."""
    return _location(spark, table(spark, folder, "genes"), "2B:400000000-700000000", use_bins=True)


def answer_view_request(
    spark: SparkSession, folder: str, view_id: str, request: dict[str, list[str]], requested_columns=()
) -> DataFrame:
    """Rows of a view's dataset matching a request, with the visible columns.

    ``request`` maps placed filter ids to their values.  Filters combine
    with AND, the values of one filter with OR.
    """
    defs = definitions(spark, folder)
    view = defs.view(view_id)
    placed = {f.id: f for f in defs.view_filters(view_id)}
    unknown = sorted(set(request) - set(placed))
    if unknown:
        raise ValueError(f"filters {unknown} are not placed in view {view_id!r}")
    df = transform_dataset(spark, defs, view.source)
    cond = F.lit(True)
    for filter_id, values in request.items():
        cond = cond & filters.request_predicate(spark, df, placed[filter_id], values)
    columns = view_columns(defs, view_id, df.columns)
    return project_view(df.where(cond), columns, requested_columns)


def query_view(spark: SparkSession, folder: str) -> DataFrame:
    """A multi-filter request on the phenotypes view."""
    request = {
        "antibiotic_name": ["ciprofloxacin", "Ciprofloxacin"],
        "species": ["Escherichia coli"],
        "mic_value": ["1", "16"],
        "country": ["Côte d'Ivoire", "Perú"],
    }
    return answer_view_request(spark, folder, "phenotypes", request)


def query_genes_view(spark: SparkSession, folder: str) -> DataFrame:
    """A combined request on the genes view: taxon, transcript count, location."""
    request = {
        "taxonomy_ancestor": ["9606"],
        "transcript_count": ["2"],
        "gene_location": ["1:1-536870912"],
    }
    return answer_view_request(spark, folder, "genes", request)
