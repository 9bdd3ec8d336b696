"""Filter predicates, one builder per filter type.

Each builder returns a boolean ``Column`` over a dataset; request values
enter plans as literals, never through SQL text.  Filters of one request
combine with AND; the values of one filter with OR.  An empty value list
matches nothing, and nulls never match.

Equality, prefix, membership and range predicates on plain columns are
pushed down to the Parquet scan by Catalyst, so row groups whose statistics
exclude the request are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetry.definitions import FilterDef
from facetry.functions.locations import candidate_bin_ranges, parse_location, ucsc_bin
from facetry.functions.values import read_as, read_number

def _nothing() -> Column:
    return F.lit(False)


def _distinct(values: Sequence) -> list:
    seen = []
    for v in values:
        if v not in seen:
            seen.append(v)
    return seen


def exact(column: Column, value: str) -> Column:
    """Equality with one value (``select``, match ``exact``)."""
    return column == F.lit(value)


def prefix(column: Column, text: str) -> Column:
    """Literal, case-sensitive prefix (``select``, match ``prefix``).

    ``%``, ``_`` and backslashes are ordinary characters here; the empty
    prefix keeps every non-null row.
    """
    return column.startswith(F.lit(text))


def any_of(column: Column, values: Sequence[str], dtype: T.DataType = T.StringType()) -> Column:
    """Equality with any of several values read as the column's type.

    Used by ``select_in`` and ``select_list``: picked values are facet
    text, so "2019" matches the integer 2019 and "20x9" matches nothing.
    """
    values = _distinct([v for v in values if v is not None])
    if not values:
        return _nothing()
    if isinstance(dtype, T.StringType):
        return column.isin(values)
    return column.isin([read_as(F.lit(v), dtype) for v in values])


def list_contains(column: Column, value: str | int, element_type: T.DataType = T.LongType()) -> Column:
    """An array column holds the value (read as the element type).

    A null or empty list, or a list lacking the value, does not match, even
    when it holds a null element.
    """
    wanted = read_as(F.lit(str(value)), element_type)
    return F.coalesce(F.array_contains(column, wanted), F.lit(False))


def in_range(column: Column, dtype: T.DataType, low: float | Column | None, high: float | Column | None) -> Column:
    """Inclusive numeric range; either bound may be omitted.

    Text cells count when they read as a decimal number; others fail.
    """
    number = read_number(column, dtype)
    cond = number.isNotNull()
    if low is not None:
        cond = cond & (number >= low)
    if high is not None:
        cond = cond & (number <= high)
    return cond


def location(
    df: DataFrame,
    flt: FilterDef,
    region: str,
    start: int,
    end: int,
    strand: str | None = None,
    use_bins: bool = False,
) -> Column:
    """Rows on ``region`` overlapping ``[start, end]`` (1-based, closed).

    With a strand, and a strand role in the filter, strands must also be
    equal.  ``use_bins`` adds the binning-index prefilter: the bin of each
    row is computed from its coordinates (a supplied bin column may be
    missing or wrong) and must lie between the request's bins of its level; rows
    without a bin (reversed or null coordinates) are tested by coordinates
    alone, so the result equals the plain overlap test.
    """
    roles = flt.location_roles
    r, s, e = F.col(roles.region), F.col(roles.start), F.col(roles.end)
    cond = (r == F.lit(region)) & (s <= F.lit(end)) & (e >= F.lit(start))
    if strand is not None and roles.strand is not None:
        cond = cond & (F.col(roles.strand) == F.lit(strand))
    if use_bins:
        row_bin = ucsc_bin(s, e)
        near = row_bin.isNull()
        for first, last in candidate_bin_ranges(start, end):
            near = near | row_bin.between(first, last)
        cond = cond & near
    return cond


def parse_location_value(spark, flt: FilterDef, text: str) -> dict | None:
    """Parse one location request with the filter's own pattern.

    Parsing runs in Spark, so requests follow exactly the rules used for
    whole tables of requests.  Returns None when the text does not parse.
    """
    row = (
        spark.range(1)
        .select(parse_location(F.lit(text), flt.regex).alias("p"))
        .select("p.*")
        .first()
    )
    if row is None or row["region"] is None or row["start"] is None or row["end"] is None:
        return None
    return row.asDict()


def request_predicate(spark, df: DataFrame, flt: FilterDef, values: Sequence[str] | None, use_bins: bool = False) -> Column:
    """Predicate of one filter of a portal request over a view's dataset.

    ``values`` are the request's texts for this filter; None means the
    filter is not part of the request (no constraint).
    """
    if values is None:
        return F.lit(True)
    values = list(values)
    if flt.type == "location":
        if not values:
            return _nothing()
        parsed = parse_location_value(spark, flt, values[0])
        if parsed is None:
            raise ValueError(f"location {values[0]!r} does not parse")
        if parsed["start"] > parsed["end"]:
            raise ValueError(f"location {values[0]!r} starts after it ends")
        return location(df, flt, parsed["region"], parsed["start"], parsed["end"], parsed["strand"], use_bins)
    column = F.col(flt.target_column)
    dtype = df.schema[flt.target_column].dataType
    if not values:
        return _nothing()
    if flt.type == "select" and flt.match == "prefix":
        cond = _nothing()
        for v in _distinct(values):
            cond = cond | prefix(column, v)
        return cond
    if flt.type in ("select", "select_in", "select_list"):
        return any_of(column, values, dtype)
    if flt.type == "list_contains":
        element = dtype.elementType if isinstance(dtype, T.ArrayType) else T.LongType()
        cond = _nothing()
        for v in _distinct(values):
            cond = cond | list_contains(column, v, element)
        return cond
    if flt.type == "range":
        low = values[0] if len(values) > 0 else None
        high = values[1] if len(values) > 1 else None
        return in_range(column, dtype, _bound(low), _bound(high))
    raise ValueError(f"unknown filter type {flt.type!r}")


def _bound(text: str | None) -> Column | None:
    """A range bound from request text, read like cells are; None leaves the side open, other text matches nothing."""
    return None if text is None else F.coalesce(read_number(F.lit(text)), F.lit(float("nan")))
