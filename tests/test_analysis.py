"""Measures and summaries against plain SQL (DuckDB), and column profiles against a plain count."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from facetry.jobs import analysis_jobs
from facetry.jobs.common import definitions
from facetry.plans.transform import transform_all
from tests.conftest import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_measures_equal_plain_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(analysis_jobs.prediction_accuracy(spark, folder), folder, analysis_jobs.PREDICTION_ACCURACY_SQL)
    assert_same(analysis_jobs.resistance_summary(spark, folder), folder, analysis_jobs.RESISTANCE_SUMMARY_SQL)


def read_number(value):
    if isinstance(value, (bool, list, dt.date)):
        return None
    text = str(value).strip(" ")
    return float(text) if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text) else None


def test_profiles_equal_a_plain_count(spark, odd):
    expected = {}
    for source, df in transform_all(spark, definitions(spark, odd)).items():
        rows = df.collect()
        for name in df.columns:
            cells = [r[name] for r in rows if r[name] is not None]
            numbers = [n for n in map(read_number, cells) if n is not None]
            distinct = len({tuple(c) if isinstance(c, list) else c for c in cells})
            fits = df.schema[name].dataType.typeName() != "array" and 1 <= distinct <= 60
            expected[source, name] = (len(rows), len(rows) - len(cells), distinct, len(numbers), min(numbers, default=None), max(numbers, default=None), fits)
    assert {(r[0], r[1]): tuple(r)[2:] for r in analysis_jobs.profile_datasets(spark, odd).collect()} == expected
