"""Facets: the selectable (value, label) lists of ``select_list`` filters.

A facet is the set of distinct pairs of a non-null column value and a label
expression evaluated on the same row.  Distinctness is on the pair, so a
value with two labels gives two entries.  Values and labels are stored as
text; their display order (``rank``) follows the label's own type, so the
number 9 precedes 10.

All facets of one dataset are computed in a single scan: every row is
turned into an array of ``(facet, value, label, sort keys)`` structs,
exploded, and de-duplicated.  The distinct runs a partial aggregation in the
scan stage, so only each task's distinct pairs are shuffled, however many
rows the dataset has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.functions.values import facet_text, read_number, sort_keys
from facetry.operators.ranking import rank_in_groups

# A facet longer than this is reported; it is never cut short.
WARN_MAX = 60

PAIR_FIELDS = ("value", "label", "label_null", "lk_int", "lk_dbl", "lk_str", "vk_int", "vk_dbl", "vk_str")


@dataclass(frozen=True)
class FacetSpec:
    """One facet: a key naming it, the value column and the label expression."""

    key: str
    column: str
    label_expr: str


def pair_struct(df: DataFrame, spec: FacetSpec) -> Column:
    """Struct of one row's facet pair: text value and label plus typed sort keys."""
    value = F.col(spec.column)
    label = F.expr(spec.label_expr)
    probe = df.select(value.alias("v"), label.alias("l")).schema
    vtype, ltype = probe["v"].dataType, probe["l"].dataType
    lk = sort_keys(label, ltype)
    vk = sort_keys(value, vtype)
    return F.struct(
        F.lit(spec.key).alias("facet"),
        F.when(value.isNotNull(), facet_text(value, vtype)).alias("value"),
        facet_text(label, ltype).alias("label"),
        label.isNull().alias("label_null"),
        lk[0].alias("lk_int"),
        lk[1].alias("lk_dbl"),
        lk[2].alias("lk_str"),
        vk[0].alias("vk_int"),
        vk[1].alias("vk_dbl"),
        vk[2].alias("vk_str"),
    )


def facet_pairs(df: DataFrame, specs: Sequence[FacetSpec]) -> DataFrame:
    """Distinct pairs of every facet in ``specs``, from one scan of ``df``.

    Columns: ``facet, value, label`` plus the typed sort keys used by
    :func:`rank_facets`.  Rows with a null value are left out.
    """
    specs = list({s.key: s for s in specs}.values())
    if not specs:
        raise ValueError("no facets to compute")
    structs = [pair_struct(df, s) for s in specs]
    exploded = df.select(F.explode(F.array(*structs)).alias("p")).select("p.*")
    return exploded.where(F.col("value").isNotNull()).distinct()


def facet_pair_counts(df: DataFrame, specs: Sequence[FacetSpec]) -> DataFrame:
    """Rows behind each facet pair of every facet in ``specs``, from one scan.

    Like :func:`facet_pairs` but counting rows per pair (``row_count``);
    the count is partially aggregated in each task before the shuffle, so
    a value held by a third of all rows costs no more than any other.
    """
    specs = list({s.key: s for s in specs}.values())
    if not specs:
        raise ValueError("no facets to count")
    structs = [pair_struct(df, s) for s in specs]
    exploded = df.select(F.explode(F.array(*structs)).alias("p")).select("p.*")
    keys = ["facet", *PAIR_FIELDS]
    return exploded.where(F.col("value").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def rank_facets(pairs: DataFrame) -> DataFrame:
    """Add ``rank``: label ascending in its own type, null labels last, ties
    broken by value ascending in its own type.

    Ranking runs on the distinct pairs, never on dataset rows, in slices
    across tasks (see :mod:`facetry.operators.ranking`).
    """
    order = [
        F.col("label_null").asc(),
        F.col("lk_int").asc_nulls_last(),
        F.col("lk_dbl").asc_nulls_last(),
        F.col("lk_str").asc_nulls_last(),
        F.col("vk_int").asc_nulls_last(),
        F.col("vk_dbl").asc_nulls_last(),
        F.col("vk_str").asc_nulls_last(),
    ]
    return rank_in_groups(pairs, "facet", order)


def facet_values(df: DataFrame, column: str, label_expr: str) -> DataFrame:
    """Distinct ``(value, label)`` text pairs of one facet (no order)."""
    pairs = facet_pairs(df, [FacetSpec("f", column, label_expr)])
    return pairs.select("value", "label")


def ranked_facet(df: DataFrame, column: str, label_expr: str) -> DataFrame:
    """One facet with its display ``rank``."""
    ranked = rank_facets(facet_pairs(df, [FacetSpec("f", column, label_expr)]))
    return ranked.select("value", "label", F.col("rank").cast("int").alias("rank"))


def facet_cardinality(facets: DataFrame, facet_values_df: DataFrame, warn_max: int = WARN_MAX) -> DataFrame:
    """Flag facets that are empty or longer than ``warn_max``.

    ``facets`` lists the facets to check (``view_filter_id`` plus any
    descriptive columns); ``facet_values_df`` holds their pairs.  The left
    join keeps facets with no pairs, which count 0.
    """
    counts = facet_values_df.groupBy("view_filter_id").agg(F.count(F.lit(1)).alias("pair_count"))
    out = facets.join(counts, "view_filter_id", "left").withColumn(
        "pair_count", F.coalesce(F.col("pair_count"), F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("pair_count") == 0, F.lit("empty"))
        .when(F.col("pair_count") > F.lit(warn_max), F.lit("too_many"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status)


def value_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Smallest and largest readable number of each column, in one scan.

    Returns one row with ``min_<i>`` and ``max_<i>`` per column, in order.
    Text counts when it reads as a decimal number; other cells are ignored.
    """
    aggs = []
    for i, c in enumerate(columns):
        number = read_number(F.col(c), df.schema[c].dataType)
        aggs += [F.min(number).alias(f"min_{i}"), F.max(number).alias(f"max_{i}")]
    return df.agg(*aggs)
