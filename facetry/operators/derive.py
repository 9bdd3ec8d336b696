"""Derived columns and the allowlist semi join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.definitions import DerivedColumn


def derive_columns(df: DataFrame, create_columns: Sequence[DerivedColumn]) -> DataFrame:
    """Keep every source column and append Spark SQL expressions in order.

    A later expression may use an earlier derived column.  A name that
    already exists (case-insensitively, as Spark resolves names) is refused
    rather than silently shadowed.  Catalyst collapses the projections into
    one, so this stays a single pass inside whole-stage codegen.
    """
    out = df
    for column in create_columns:
        existing = {c.lower() for c in out.columns}
        if column.name.lower() in existing:
            raise ValueError(f"derived column {column.name!r} clashes with an existing column")
        out = out.select("*", F.expr(column.command).alias(column.name))
    return out


def allowlist_semi_join(df: DataFrame, allowlist: DataFrame, column: str, list_column: str | None = None) -> DataFrame:
    """Keep rows of ``df`` whose ``column`` equals some value of the allowlist.

    Comparison is exact (case and spaces count); values listed several
    times keep a row once; nulls never match.  A left semi join never
    multiplies rows, so repeated rows of ``df`` stay repeated exactly.
    Spark broadcasts the list when its estimated size is under the
    broadcast threshold and otherwise shuffles both sides; adaptive
    execution splits a skewed join key (one sample can hold a tenth of
    all rows) into several tasks.
    """
    list_column = list_column or allowlist.columns[0]
    values = allowlist.select(F.col(list_column).alias("_allowed")).where(F.col("_allowed").isNotNull())
    return df.join(values, df[column] == values["_allowed"], "left_semi")
