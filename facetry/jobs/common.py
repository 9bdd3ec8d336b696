"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetry.definitions import Definitions
from facetry.workspace import join_path

# The location pattern of the documented location filters: a region (no
# colon), ":", start digits, "-", end digits, then an optional ":" and an
# optional strand sign.
LOCATION_PATTERN = r"(?P<region>[^:]+):(?P<start>\d+)-(?P<end>\d+):?(?P<strand>[+-])?"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def definitions(spark: SparkSession, folder: str) -> Definitions:
    return Definitions.read(spark, folder)
