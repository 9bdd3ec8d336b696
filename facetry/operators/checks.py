"""Integrity checks.  Each returns a DataFrame of violations; empty is good.

Key and reference checks work on any table and replace the database
constraints a Parquet release cannot enforce.  Definition checks compare
the definition tables with each other and with the datasets' columns; a
release is only built when they return no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.definitions import CATALOG_TABLES, FILTER_TYPES


def _key_text(cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (``key_value, row_count``).

    Rows with a null key part are left to :func:`null_counts`.  The count
    is a partial aggregation per task before the shuffle, so a hot key
    never gathers its rows in one place.
    """
    present = df.where(F.lit(True) if not keys else _all_present(keys))
    counted = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(F.col("row_count") > 1).select(
        _key_text(keys).alias("key_value"), F.col("row_count").cast("bigint")
    )


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number of null cells per column, one row per column that has any."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("row_count")) for c in columns])
        ).alias("s")
    ).select("s.*")
    return stacked.where(F.col("row_count") > 0)


def check_key(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` held by several rows, plus one row for null keys.

    Columns ``key_value, row_count``; the null row (key_value null) counts
    the rows whose key is null and appears only when there are any.  Rows
    equal in every column still count separately.
    """
    counted = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where((F.col("row_count") > 1) | F.col("key_value").isNull()).select(
        F.col("key_value").cast("string").alias("key_value"), F.col("row_count").cast("bigint")
    )


def missing_parents(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference has no parent (``missing_value``).

    Repeated orphans give repeated rows.
    """
    keys = parent.select(F.col(parent_column).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    refs = child.select(F.col(child_column).alias("_ref")).where(F.col("_ref").isNotNull())
    orphans = refs.join(keys, refs["_ref"] == keys["_parent"], "left_anti")
    return orphans.select(F.col("_ref").cast("string").alias("missing_value"))


def missing_parent_counts(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct orphan references with the number of child rows carrying each.

    The child side is counted per reference first, so the anti join moves
    one row per distinct reference instead of every child row.
    """
    counts = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("_ref"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    keys = parent.select(F.col(parent_column).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    orphans = counts.join(keys, counts["_ref"] == keys["_parent"], "left_anti")
    return orphans.select(F.col("_ref").cast("string").alias("missing_value"), F.col("row_count").cast("bigint"))


# -- catalog ---------------------------------------------------------------

# Uniqueness rules of the catalog: (table, rule name, key columns).
CATALOG_UNIQUE_KEYS = (
    ("view", "primary_key", ("view_id",)),
    ("view", "unique", ("id",)),
    ("view", "unique", ("url_name",)),
    ("view_filter_group", "primary_key", ("view_filter_group_id",)),
    ("view_filter_group", "unique", ("view_id", "id")),
    ("view_filter", "primary_key", ("view_filter_id",)),
    ("view_filter", "unique", ("id",)),
    ("view_filter_value", "unique", ("view_filter_id", "value", "label")),
    ("view_column", "primary_key", ("view_column_id",)),
    ("view_column", "unique", ("view_id", "name")),
)

# Columns of each catalog table that may not be null.
CATALOG_NOT_NULL = {
    "view": ("view_id", "id", "url_name", "name", "source"),
    "view_filter_group": ("view_filter_group_id", "view_id", "id", "label", "rank"),
    "view_filter": ("view_filter_id", "view_filter_group_id", "id", "label", "filter_type", "rank"),
    "view_filter_value": ("view_filter_id", "value", "label"),
    "view_column": (
        "view_column_id",
        "view_id",
        "name",
        "label",
        "type",
        "sortable",
        "hidden",
        "rank",
        "enable_by_default",
    ),
    "release": ("release_label", "schema_version"),
}

# References between catalog tables: (child, column, parent, column).
CATALOG_FOREIGN_KEYS = (
    ("view_filter_group", "view_id", "view", "view_id"),
    ("view_filter", "view_filter_group_id", "view_filter_group", "view_filter_group_id"),
    ("view_filter_value", "view_filter_id", "view_filter", "view_filter_id"),
    ("view_column", "view_id", "view", "view_id"),
)


def check_catalog_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, uniqueness and not-null violations of the catalog.

    One row per violated rule and key value: ``table_name, rule,
    key_value, row_count``.  Null violations name the column as key value.
    """
    parts = []
    for table, rule, keys in CATALOG_UNIQUE_KEYS:
        rule_name = f"{rule}({','.join(keys)})"
        parts.append(
            duplicate_keys(tables[table], keys).select(
                F.lit(table).alias("table_name"), F.lit(rule_name).alias("rule"), "key_value", "row_count"
            )
        )
    for table, columns in CATALOG_NOT_NULL.items():
        parts.append(
            null_counts(tables[table], columns).select(
                F.lit(table).alias("table_name"),
                F.lit("not_null").alias("rule"),
                F.col("column").alias("key_value"),
                F.col("row_count").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_catalog_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows of the catalog pointing at no parent row."""
    parts = []
    for child, ccol, parent, pcol in CATALOG_FOREIGN_KEYS:
        parts.append(
            missing_parents(tables[child], ccol, tables[parent], pcol).select(
                F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"), "missing_value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- definitions -----------------------------------------------------------


def _violation(df: DataFrame, rule: str, view_id: Column | None, subject: Column) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"),
        (view_id if view_id is not None else F.lit(None)).cast("string").alias("view_id"),
        subject.cast("string").alias("subject"),
    )


def _placements(view_defs: DataFrame) -> DataFrame:
    return view_defs.select(
        F.col("id").alias("view_id"), F.explode("filters").alias("g")
    ).select("view_id", F.col("g.group_id").alias("group_id"), F.explode("g.filter_ids").alias("filter_id"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_filter_refs(dataset_defs: DataFrame, filter_defs: DataFrame, view_defs: DataFrame) -> DataFrame:
    """Errors among filters, groups, views and datasets (``rule, view_id, subject``)."""
    placed = _placements(view_defs)
    fids = filter_defs.select(F.col("id").alias("fid")).distinct()
    parts = [
        _violation(
            placed.join(fids, placed["filter_id"] == fids["fid"], "left_anti"),
            "unknown_filter",
            F.col("view_id"),
            F.col("filter_id"),
        ),
        _violation(
            filter_defs.join(placed, filter_defs["id"] == placed["filter_id"], "left_anti"),
            "unused_filter",
            None,
            F.col("id"),
        ),
        _violation(
            filter_defs.groupBy("id").count().where("count > 1"), "duplicate_filter", None, F.col("id")
        ),
    ]
    groups = view_defs.select(F.col("id").alias("view_id"), F.explode("filters").alias("g")).select(
        "view_id", F.col("g.group_id").alias("group_id")
    )
    parts.append(
        _violation(
            groups.where(F.col("group_id").isNotNull()).groupBy("view_id", "group_id").count().where("count > 1"),
            "duplicate_group",
            F.col("view_id"),
            F.col("group_id"),
        )
    )
    parts.append(
        _violation(
            placed.groupBy("view_id", "filter_id").count().where("count > 1"),
            "duplicate_view_filter",
            F.col("view_id"),
            F.col("filter_id"),
        )
    )
    parts.append(
        _violation(
            filter_defs.where(~F.coalesce(F.col("type").isin(list(FILTER_TYPES)), F.lit(False))),
            "unknown_filter_type",
            None,
            F.col("id"),
        )
    )
    names = dataset_defs.select(F.col("name").alias("_ds")).distinct()
    parts.append(
        _violation(
            view_defs.join(names, view_defs["source"] == names["_ds"], "left_anti"),
            "unknown_source",
            F.col("id"),
            F.col("source"),
        )
    )
    parts.append(
        _violation(
            dataset_defs.groupBy("name").count().where("count > 1"), "duplicate_dataset", None, F.col("name")
        )
    )
    parts.append(
        _violation(
            dataset_defs.where(F.col("name").isin(list(CATALOG_TABLES))),
            "reserved_dataset_name",
            None,
            F.col("name"),
        )
    )
    return _union(parts)


def check_column_refs(
    filter_defs: DataFrame, view_defs: DataFrame, column_overrides: DataFrame, dataset_columns: DataFrame
) -> DataFrame:
    """Column names in definitions that name no column of the view's dataset.

    ``dataset_columns`` is :func:`facetry.sources.describe_columns` of the
    transformed datasets; names compare exactly, case included.
    """
    view_cols = view_defs.select(F.col("id").alias("view_id"), F.col("source")).join(
        dataset_columns.select(F.col("source"), F.col("name").alias("_col")), "source"
    ).select("view_id", "_col")

    def unknown(refs: DataFrame, rule: str) -> DataFrame:
        missing = refs.join(
            view_cols, (refs["view_id"] == view_cols["view_id"]) & (refs["subject"] == view_cols["_col"]), "left_anti"
        )
        return _violation(missing, rule, F.col("view_id"), F.col("subject"))

    listed = view_defs.select(F.col("id").alias("view_id"), F.explode("columns").alias("c")).select(
        "view_id", F.col("c.name").alias("subject")
    )
    known_views = view_defs.select(F.col("id").alias("_v"))
    overrides = column_overrides.join(known_views, column_overrides["view_id"] == known_views["_v"], "left_semi").select(
        "view_id", F.col("column_name").alias("subject")
    )
    placed = _placements(view_defs)
    defs = filter_defs.select("id", "type", "query_columns")
    with_defs = placed.join(defs, placed["filter_id"] == defs["id"])
    qc = F.col("query_columns")
    roles = F.array(*[qc[r] for r in ("column", "region", "start", "end", "strand", "bin")])
    query_refs = (
        with_defs.where(qc.isNotNull())
        .select("view_id", F.explode(roles).alias("subject"))
        .where(F.col("subject").isNotNull())
    )
    facet_refs = with_defs.where(qc.isNull() & (F.col("type") == "select_list")).select(
        "view_id", F.col("filter_id").alias("subject")
    )
    return _union(
        [
            unknown(listed, "unknown_listed_column"),
            unknown(overrides, "unknown_override_column"),
            unknown(query_refs, "unknown_query_column"),
            unknown(facet_refs, "missing_facet_column"),
        ]
    )


def check_required(filter_defs: DataFrame) -> DataFrame:
    """Filters lacking an attribute their type needs (``missing_required``)."""
    t = F.col("type")
    qc = F.col("query_columns")
    missing = (
        ((t.isin("select", "select_in")) & F.col("match").isNull())
        | ((t == "select_list") & F.col("filter_labels").isNull())
        | (
            (t == "location")
            & (
                F.col("regex").isNull()
                | qc.isNull()
                | qc["region"].isNull()
                | qc["start"].isNull()
                | qc["end"].isNull()
            )
        )
    )
    return _violation(filter_defs.where(missing), "missing_required", None, F.col("id"))


def validate_definitions(
    dataset_defs: DataFrame,
    filter_defs: DataFrame,
    view_defs: DataFrame,
    column_overrides: DataFrame,
    dataset_columns: DataFrame,
) -> DataFrame:
    """All definition checks together; any row stops a release build."""
    dup_ids = view_defs.groupBy("id").count().where("count > 1")
    dup_urls = view_defs.groupBy("url_name").count().where("count > 1")
    return _union(
        [
            check_filter_refs(dataset_defs, filter_defs, view_defs),
            check_column_refs(filter_defs, view_defs, column_overrides, dataset_columns),
            _violation(dup_ids, "duplicate_view_id", None, F.col("id")),
            _violation(dup_urls, "duplicate_url_name", None, F.col("url_name")),
            check_required(filter_defs),
        ]
    )
