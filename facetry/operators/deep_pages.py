"""Pages far down a sorted view.

A top-k has to keep all rows before the page.  Here rows are counted first, by
ranges of the sort order, and only the ranges that hold the page are kept.
This repeats within them until few rows are left before the page, so a page at
any depth gathers about as many rows as one near the top.  Each count is one
scan of the sort columns and returns one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from facetry.operators.views import page, sort_order

#: Rows before the page that may be gathered with it.
GATHERED_ROWS = 100_000
RANGES = 64
#: Sampled rows for each range; more make ranges more equal.
SAMPLED = 32


def _before(df: DataFrame, keys: Sequence[tuple[str, bool]], bound: Row) -> Column:
    """True for rows that stand before ``bound``, the text of its sort keys; nulls are last."""
    result = F.lit(False)
    for (name, descending), text in reversed(list(zip(keys, bound))):
        cell, value = F.col(f"`{name}`"), F.lit(text).cast(df.schema[name].dataType)
        earlier = cell.isNotNull() if text is None else F.coalesce(cell > value if descending else cell < value, F.lit(False))
        result = earlier | (cell.eqNullSafe(value) & result)
    return result


def deep_page(
    df: DataFrame,
    sort_column: str | None,
    descending: bool,
    tie_column: str,
    offset: int,
    size: int,
    rank_column: str = "rank",
    gathered: int = GATHERED_ROWS,
) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` in the order of ``sort_order``, with their position as a long.

    Gives the rows of ``page``.  Rows that are equal in both columns cannot be
    told apart and are gathered together, so ``tie_column`` should be a key.
    An offset past the last row gives no rows.
    """
    keys = [(tie_column, False)] if sort_column is None else [(sort_column, descending), (tie_column, False)]
    order = sort_order(sort_column, descending, tie_column)
    rows, total, skipped = df, df.count(), 0
    while min(offset - skipped, total) > gathered:
        sample = rows.select(*[f"`{n}`" for n in dict.fromkeys(n for n, _ in keys)]).sample(min(1.0, SAMPLED * RANGES / total), seed=7)
        found = sample.orderBy(*order).select(*[F.col(f"`{n}`").cast("string").alias(f"k{i}") for i, (n, _) in enumerate(keys)]).collect()
        bounds = list(dict.fromkeys(found[i * len(found) // RANGES] for i in range(1, RANGES))) if found else []
        if not bounds:
            break
        before = [_before(df, keys, b) for b in bounds]
        counts = rows.agg(*[F.count_if(b) for b in before]).first()
        low = max((i for i, n in enumerate(counts) if n <= offset - skipped), default=None)
        high = next((i for i, n in enumerate(counts) if n >= offset - skipped + size), None)
        start, end = 0 if low is None else counts[low], total if high is None else counts[high]
        if end - start == total:
            break
        rows = rows if low is None else rows.where(~before[low])
        rows = rows if high is None else rows.where(before[high])
        skipped, total = skipped + start, end - start
    found = page(rows, order, offset - skipped, size, rank_column)
    return found.withColumn(rank_column, F.col(rank_column).cast("bigint") + skipped)
