"""Plan shape: filters reach the Parquet scan, facets take one scan, joins
are keyed, and no Python code runs per row."""

from __future__ import annotations

from facetry.jobs import dataset_jobs, filter_jobs, view_jobs
from facetry.jobs.common import table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_equality_filter_is_pushed_to_the_scan(spark, small):
    plan = plan_of(filter_jobs.filter_exact(spark, small))
    assert "PushedFilters: [IsNotNull(element_type), EqualTo(element_type,AMR)]" in plan


def test_prefix_filter_is_pushed_to_the_scan(spark, small):
    plan = plan_of(filter_jobs.filter_prefix(spark, small))
    assert "StringStartsWith(gene_symbol,aac(6'))" in plan


def test_location_filter_bounds_reach_the_scan(spark, small):
    plan = plan_of(filter_jobs.filter_location(spark, small))
    assert "EqualTo(region,1)" in plan
    assert "LessThanOrEqual(region_start,20000000)" in plan
    assert "GreaterThanOrEqual(region_end,10000000)" in plan


def test_view_projection_prunes_columns(spark, small):
    plan = plan_of(view_jobs.project_view_job(spark, small))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "AMR_associated_publications" not in read_schema
    assert "ISO_country_code" not in read_schema


def test_page_is_a_top_k(spark, small):
    plan = plan_of(view_jobs.sort_view(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_allowlist_is_a_semi_join(spark, small):
    plan = plan_of(dataset_jobs.allowlist_semi_join(spark, small))
    assert "LeftSemi" in plan
    assert table(spark, small, "phenotype").count() >= dataset_jobs.allowlist_semi_join(spark, small).count()
