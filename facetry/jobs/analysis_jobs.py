"""Jobs that measure and summarise the data of a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetry.jobs.common import definitions, table
from facetry.plans import analysis
from facetry.plans.transform import transform_all, transform_dataset

_LATEST_TESTS = """
latest AS (
  SELECT * FROM phenotype_submissions WHERE BioSample_ID IS NOT NULL AND antibiotic_ontology IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY BioSample_ID, antibiotic_ontology ORDER BY last_modified DESC, submission_id DESC) = 1
)"""

# Agreement of published predictions with the latest tests, per antibiotic.
PREDICTION_ACCURACY_SQL = f"""
WITH {_LATEST_TESTS},
published AS (SELECT BioSample_ID, antibiotic_ontology FROM genotype WHERE BioSample_ID IN (SELECT biosample_id FROM biosample_allowlist)),
judged AS (
  SELECT antibiotic_ontology, lower(resistance_phenotype) = 'resistant' AS r,
         (BioSample_ID, antibiotic_ontology) IN (SELECT (BioSample_ID, antibiotic_ontology) FROM published WHERE antibiotic_ontology IS NOT NULL) AS p
  FROM latest
  WHERE lower(resistance_phenotype) IN ('resistant', 'susceptible') AND BioSample_ID IN (SELECT BioSample_ID FROM published)
)
SELECT antibiotic_ontology, count(*) FILTER (r AND p) AS true_positives, count(*) FILTER (r AND NOT p) AS false_negatives,
       count(*) FILTER (NOT r AND p) AS false_positives, count(*) FILTER (NOT r AND NOT p) AS true_negatives,
       count(*) FILTER (r AND p) / nullif(count(*) FILTER (r), 0) AS sensitivity,
       count(*) FILTER (NOT r AND NOT p) / nullif(count(*) FILTER (NOT r), 0) AS specificity
FROM judged GROUP BY antibiotic_ontology
"""

# Tested and resistant samples per antibiotic at four levels of detail.
RESISTANCE_SUMMARY_SQL = f"""
WITH {_LATEST_TESTS},
counted AS (
  SELECT antibiotic_ontology, trim(species, ' ') AS species, country, collection_year, lower(resistance_phenotype) = 'resistant' AS r
  FROM latest WHERE resistance_phenotype IS NOT NULL
)
SELECT antibiotic_ontology, CAST(3 - grouping(species) - grouping(country) - grouping(collection_year) AS INTEGER) AS level,
       species, country, collection_year, count(*) AS tested, count(*) FILTER (r) AS resistant, count(*) FILTER (r) / count(*) AS resistant_share
FROM counted
GROUP BY GROUPING SETS ((antibiotic_ontology), (antibiotic_ontology, species), (antibiotic_ontology, species, country),
                        (antibiotic_ontology, species, country, collection_year))
"""


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of the published resistance predictions with the latest laboratory tests, per antibiotic."""
    defs = definitions(spark, folder)
    return analysis.prediction_accuracy(transform_dataset(spark, defs, "genotype"), table(spark, folder, "phenotype_submissions"))


def resistance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many tested samples resist each antibiotic, in total and by species, country and year."""
    return analysis.resistance_summary(table(spark, folder, "phenotype_submissions"))


def profile_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the release's datasets, for choosing filters, facets and bounds."""
    return analysis.profile_columns(transform_all(spark, definitions(spark, folder)))
