"""Dataset readers: Parquet keeps its own types, CSV is read as text.

CSV exports are read with a header, every column as a string and no type
inference, with RFC 4180 quoting (doubled quotes, quoted commas and
newlines).  A row with the wrong number of fields fails the read.
Compression is recognised from the file name (``.gz``, ``.bz2``, ``.zst``
and the other codecs Hadoop knows), so ``x.csv.gz`` reads like ``x.csv``.

A CSV file with newlines inside fields, and any gzip file, can only be read by
one task, so large exports of these kinds should be delivered as many files.
Other CSV files are split across tasks; one pass over the lines tells which
kind a plain CSV is, unless ``multi_line`` says so.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_NAME = re.compile(r"\.csv(\.[A-Za-z0-9]+)?/?$", re.IGNORECASE)
_PLAIN_CSV = re.compile(r"\.csv/?$", re.IGNORECASE)
_PARQUET_NAME = re.compile(r"\.parquet/?$", re.IGNORECASE)


def detect_format(path: str) -> str:
    """Return ``"parquet"`` or ``"csv"`` from the path's ending."""
    if _PARQUET_NAME.search(path):
        return "parquet"
    if _CSV_NAME.search(path):
        return "csv"
    raise ValueError(f"cannot tell the format of {path!r}; name it .parquet, .csv or .csv.<codec>")


def _has_newlines_in_fields(spark: SparkSession, path: str) -> bool:
    """Whether a line ends within quotes: it then holds an odd number of them."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return bool(spark.read.text(path).agg(F.bool_or(quotes % 2 == 1)).first()[0])


def read_csv_text(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Read a CSV export with a header; every column comes back as text.

    Empty fields, quoted or not, read as null.  Malformed rows (wrong field
    count) make the job fail.
    """
    if multi_line is None:
        multi_line = not _PLAIN_CSV.search(path) or _has_newlines_in_fields(spark, path)

    def reader(header: bool):
        return (
            spark.read.option("header", header)
            .option("inferSchema", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
        )

    # Read the first record as it is written (Spark would rename repeated
    # or blank header names) to learn the column names, then read with an
    # explicit all-string schema so no inference pass runs over the data.
    first = reader(False).csv(path).limit(1).collect()
    columns = [c for c in first[0]] if first else []
    if not columns or len(set(columns)) != len(columns) or any(c is None or not c.strip() for c in columns):
        raise ValueError(f"CSV header of {path!r} must hold distinct, non-blank names: {columns}")
    schema = ", ".join(f"`{c}` string" for c in columns)
    return reader(True).schema(schema).csv(path)


def read_table(spark: SparkSession, path: str, fmt: str | None = None, multi_line: bool | None = None) -> DataFrame:
    """Read a dataset input, choosing the format from the name unless given."""
    fmt = fmt or detect_format(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv_text(spark, path, multi_line=multi_line)
    raise ValueError(f"unsupported format {fmt!r}")
