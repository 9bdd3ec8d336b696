"""Writing release tables as zstd-compressed Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet_zstd(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    cluster_by: Sequence[str] = (),
) -> str:
    """Write ``df`` to ``path`` as zstd Parquet and return the path.

    ``cluster_by`` sorts rows inside each output file (no shuffle), so
    Parquet row-group statistics on those columns let range predicates,
    such as interval overlap on region and start, skip row groups.
    """
    out = df.sortWithinPartitions(*cluster_by) if cluster_by else df
    out.write.mode(mode).option("compression", "zstd").parquet(path)
    return path
