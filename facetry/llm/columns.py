"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.workspace import new_work_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[ \\t-\\r]+"


def strip(text: Column) -> Column:
    """The text without leading and trailing white space."""
    return F.btrim(text, F.lit(SPACES))


def split_words(text: Column) -> Column:
    """The words of a text in order; none for an empty text."""
    stripped = strip(text)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, SPACE_RUN))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Later steps read the files, so a lost executor never repeats the work
    behind them and a plan that uses the table twice computes it once.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` random rows, or all if there are no more.

    Every task keeps its share, so no task and no shuffle handles more than
    the sample, however large the table is.
    """
    total = df.count()
    return df if total <= rows else df.sample(rows / total, seed=7)


def range_ids(df: DataFrame, column: str, parts: int) -> Callable[[Column], Column]:
    """A function that gives the number of the range a value of ``column`` falls in, for ``repartitionById``.

    The bounds come from a random sample of about 64 values a part, read from
    this column alone.  Ranges follow the column's order; nulls go first.
    """
    values = sorted(r[0] for r in sample_rows(df.select(column).filter(F.col(column).isNotNull()), 64 * parts).collect())
    bounds = sorted({values[i * len(values) // parts] for i in range(1, parts)}) if values else []
    if not bounds:
        return lambda value: F.lit(0)
    at = F.array(*[F.lit(b).cast(df.schema[column].dataType) for b in bounds])
    return lambda value: F.when(value.isNull(), 0).otherwise(F.size(F.filter(at, lambda b: b <= value)))


def shuffle_parts(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
