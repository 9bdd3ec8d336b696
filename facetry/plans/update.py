"""Bringing a release up to date with the next delivery, writing only what changed.

Rows have no key here: two deliveries are compared as bags of whole rows.  Each
row is reduced to a 128-bit hash in the scan, and only hashes are shuffled, so
the comparison moves 16 bytes a row whatever its width.  Rows whose number of
copies differs are the changes.  Files of the old build without any changed row
stay where they are and become part of the new build; the others are written
again without their changed rows, together with the changed rows of the delivery.
If every file holds a change, the delivery is written as it is, so that no whole
rows are shuffled to tell changed ones from others.

The new build appears as a whole, like any other (see ``facetry.plans.release``).
It reads files of earlier builds, so these builds must stay; replacing the
release with ``build_release`` makes a build of its own files.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetry.definitions import CATALOG_TABLES, Definitions
from facetry.plans.release import ReleaseError, checked_datasets, current_build, write_as_build, write_catalog
from facetry.plans.transform import write_dataset
from facetry.sources.stored import KEPT, read_files, read_stored
from facetry.sources.writers import write_parquet_zstd
from facetry.workspace import new_work_dir

_HASH = ["_row_hash_1", "_row_hash_2"]
_REPORT = "table_name string, row_count bigint, rows_added bigint, rows_removed bigint"


def with_row_hash(df: DataFrame) -> DataFrame:
    """``df`` with a 128-bit hash of each row over names, types and values of all columns.

    Nulls are equal to each other and to nothing else.  Case, white space and
    the order of list elements count.
    """
    def cell(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            # Hashing a list skips its nulls; its text does not.
            micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
            return F.to_json(value, {"timestampFormat": micros, "timestampNTZFormat": micros, "ignoreNullFields": "false"})
        return value

    # A null leaves the hash as it is, so whether a cell is null is hashed too.
    cells = [part for f in df.schema.fields for part in (cell(f), F.col(f"`{f.name}`").isNull())]
    shape = str(df.dtypes)
    return df.withColumns({name: F.xxhash64(F.lit(f"{name} {shape}"), *cells) for name in _HASH})


def changed_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Hash of every row whose number of copies differs, with the copies ``before`` and ``after``."""
    sides = [
        with_row_hash(df).select(*_HASH, F.lit(before).alias("before"), F.lit(after).alias("after"))
        for df, before, after in ((new, 0, 1), (old, 1, 0))
    ]
    copies = sides[0].unionByName(sides[1]).groupBy(*_HASH).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return copies.where("before <> after")


def count_changes(changes: DataFrame) -> tuple[int, int]:
    """Rows added and rows removed."""
    more = F.col("after") - F.col("before")
    return tuple(changes.agg(*[F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)) for n in (more, -more)]).first())


def update_dataset(spark: SparkSession, defs: Definitions, name: str, new: DataFrame, old_path: str, path: str, work: str) -> tuple[int, int]:
    """Store the rows of ``new`` at ``path``, keeping files of ``old_path`` that did not change; returns rows added and removed."""
    old = read_stored(spark, old_path)
    if defs.dataset(name).filter:
        # Read twice below; written first, so that an allowlist too long to broadcast shuffles the rows once.
        new = spark.read.parquet(write_parquet_zstd(new, f"{work}/{name}-delivery"))
    # Written, so that its true size decides whether the joins below broadcast it.
    changes = spark.read.parquet(write_parquet_zstd(changed_rows(new, old), f"{work}/{name}"))
    parts = F.split("_metadata.file_path", "/")
    place = [F.element_at(parts, -3).alias("build"), F.element_at(parts, -1).alias("file")]
    touched = with_row_hash(old).select(*_HASH, *place).join(changes, _HASH, "left_semi").select("build", "file").distinct().collect()
    kept = list(set(old.select(*place).distinct().collect()) - set(touched))

    rows = new
    if kept:
        rows = with_row_hash(new).join(changes.where("after > 0"), _HASH, "left_semi")
        if touched:
            left = with_row_hash(read_files(spark, old_path, touched, old.schema, own=False)).join(changes, _HASH, "left_anti")
            rows = rows.unionByName(left)
        rows = rows.drop(*_HASH)
    write_dataset(spark, defs, name, rows, path)
    write_parquet_zstd(spark.createDataFrame(kept, "build string, file string").coalesce(1), path + KEPT)
    return count_changes(changes)


def update_release(
    spark: SparkSession,
    defs: Definitions,
    target: str,
    as_of: _dt.date | None = None,
    sources: Mapping[str, DataFrame] | None = None,
    row_keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Make the release under ``target`` equal to a complete build over the present sources.

    Returns ``table_name, row_count, rows_added, rows_removed`` for every table
    but ``release``.  A row's copies count one by one, and facet ranks do not
    count as differences.  Takes ``sources`` and ``row_keys`` as
    ``build_release`` does.  The delivery is complete, so rows streamed into the
    old build stay only if the delivery holds them.  The small catalog tables
    and the facet lists are computed anew from the updated datasets.

    Readers see the old release until all tables are written, and go on doing
    so if the update fails or stops.  Read the updated release with
    ``open_release``, which knows the files kept from earlier builds.
    """
    datasets = checked_datasets(spark, defs, sources, row_keys)
    old = current_build(spark, target)
    if old is None:
        raise ReleaseError(f"{target} holds no release to update")
    work = new_work_dir(spark, "release-update")

    def write(build: str) -> list[tuple[str, int, int]]:
        with ThreadPoolExecutor(max_workers=len(datasets)) as pool:
            jobs = {n: pool.submit(update_dataset, spark, defs, n, df, f"{old}/{n}", f"{build}/{n}", work) for n, df in datasets.items()}
            changes = [(n, *job.result()) for n, job in jobs.items()]
        compare = partial(_catalog_changes, spark, old, build)
        write_catalog(spark, defs, {n: read_stored(spark, f"{build}/{n}") for n in datasets}, build, as_of, row_keys)
        return changes + [(n, *compare(n)) for n in CATALOG_TABLES if n != "release"]

    build, changes = write_as_build(spark, target, write)
    return spark.createDataFrame([(n, read_stored(spark, f"{build}/{n}").count(), *counts) for n, *counts in changes], _REPORT)


def _catalog_changes(spark: SparkSession, old: str, new: str, name: str) -> tuple[int, int]:
    # A facet value that comes or goes moves the ranks of those after it.
    now, before = (spark.read.parquet(f"{build}/{name}") for build in (new, old))
    if name == "view_filter_value":
        now, before = now.drop("rank"), before.drop("rank")
    return count_changes(changed_rows(now, before))
