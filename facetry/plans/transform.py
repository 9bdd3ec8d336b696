"""Making the datasets of a release from their definitions.

A dataset is read from its source (Parquet keeps its types, CSV is all
text), gets its derived columns in the listed order, and, when it names an
allowlist, keeps only rows whose key is on that list.  The result is one
scan, one projection and at most one semi join.  A dataset that views search
by location is shuffled once when written, so that each file holds a range of
locations; the others are written as they are read.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from facetry.definitions import Definitions
from facetry.operators.derive import allowlist_semi_join, derive_columns
from facetry.sources.readers import read_table
from facetry.sources.writers import write_parquet_zstd
from facetry.workspace import join_path


def read_allowlist(spark: SparkSession, path: str) -> DataFrame:
    """An allowlist: a Parquet table (first column) or a text file, one value per line."""
    if path.lower().endswith((".txt", ".txt.gz", ".list")):
        return spark.read.text(path)
    return read_table(spark, path)


def source_frame(spark: SparkSession, defs: Definitions, name: str) -> DataFrame:
    ds = defs.dataset(name)
    return read_table(spark, join_path(defs.base_dir, ds.path))


def transform_dataset(
    spark: SparkSession, defs: Definitions, name: str, source: DataFrame | None = None
) -> DataFrame:
    """The dataset ``name`` as a release holds it (lazy, nothing written).

    ``source`` replaces the defined source, for inputs delivered another
    way (a CSV export, a stream batch).  The allowlist is applied after the
    derived columns.
    """
    ds = defs.dataset(name)
    df = source if source is not None else source_frame(spark, defs, name)
    out = derive_columns(df, ds.create_columns)
    if ds.filter:
        allow = read_allowlist(spark, join_path(defs.base_dir, ds.filter))
        out = allowlist_semi_join(out, allow, ds.filter_column or out.columns[0])
    return out


def transform_all(spark: SparkSession, defs: Definitions, sources: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every defined dataset, in definition order (lazy); ``sources`` replaces the defined sources of some."""
    return {d.name: transform_dataset(spark, defs, d.name, (sources or {}).get(d.name)) for d in defs.ordered_datasets()}


def location_cluster_columns(defs: Definitions, name: str, columns: list[str]) -> list[str]:
    """Region and start columns of location filters used on this dataset."""
    for view in defs.ordered_views():
        if view.source != name:
            continue
        for flt in defs.view_filters(view.id):
            roles = flt.location_roles
            if flt.type == "location" and roles.region in columns and roles.start in columns:
                return [roles.region, roles.start]
    return []


def write_dataset(
    spark: SparkSession, defs: Definitions, name: str, df: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write a transformed dataset as zstd Parquet and return it read back.

    Rows with a location are laid out by region and start over all files and
    within each, so a search by location skips the files and row groups of
    other places.  A region that holds many rows spreads over many files;
    ``spark.sql.shuffle.partitions`` bounds their number.
    """
    place = location_cluster_columns(defs, name, df.columns)
    write_parquet_zstd(df.repartitionByRange(*place) if place else df, path, mode=mode, cluster_by=place)
    return spark.read.parquet(path)


def write_datasets(
    spark: SparkSession, defs: Definitions, datasets: dict[str, DataFrame], folder: str, mode: str = "errorifexists"
) -> dict[str, DataFrame]:
    """Write several transformed datasets to ``<folder>/<name>`` at once.

    The writes are independent Spark jobs submitted together, so a small
    dataset does not leave the rest of the cluster idle while it is written.
    Returns the datasets read back from their files, by name.
    """
    def write(name: str) -> DataFrame:
        return write_dataset(spark, defs, name, datasets[name], f"{folder}/{name}", mode)

    with ThreadPoolExecutor(max_workers=max(1, len(datasets))) as pool:
        done = {name: pool.submit(write, name) for name in datasets}
        return {name: f.result() for name, f in done.items()}
