"""Answer searches from a built release, as the portal shows them.

Everything comes from the release's own tables: pages from its datasets, with
the rows streamed into them since, and what to show and how to render it from
its catalog.  Pages are found first with sort and filter columns alone; only
their rows are then fetched with the visible columns, so wide columns of other
rows are never moved.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetry.definitions import Definitions
from facetry.functions.links import array_links, labelled_link_parts, link
from facetry.plans.requests import answer_search_requests
from facetry.sources.writers import write_parquet_zstd
from facetry.streaming.phenotype_stream import read_streamed_dataset
from facetry.workspace import new_work_dir

_CELLS = "request_id bigint, rank int, column_rank int, column_name string, texts array<string>, urls array<string>"


@dataclass
class ServedPages:
    """``cells``: request_id, rank, column_rank, column_name, texts, urls.  ``refused``: request_id, view_id, reason."""

    cells: DataFrame
    refused: DataFrame


def cell_text(cell: Column, dtype: T.DataType) -> Column:
    """Text of a cell: time stamps to the microsecond, other types as Spark writes them."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(cell, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return cell.cast("string")


def rendered_cell(column: Row, dtype: T.DataType) -> Column:
    """One cell as the catalog's ``view_column`` row says: its rank and name, and equally long lists of texts and URLs.

    Both lists are empty for a null cell; a text that is no link has a null URL.
    """
    cell = cell_text(F.col(f"`{column.name}`"), dtype)
    if column.type == "array-link":
        links = array_links(cell, column.delimiter or ";", column.url or "")
    elif column.type == "labelled-link":
        links = F.array(labelled_link_parts(cell))
    elif column.type == "link":
        links = F.array(link(cell, column.url or ""))
    else:
        links = F.array(F.struct(cell.alias("text"), F.lit(None).cast("string").alias("url")))
    none = F.array().cast("array<string>")
    return F.struct(
        F.lit(column.rank).alias("column_rank"),
        F.lit(column.name).alias("column_name"),
        F.when(cell.isNotNull(), links["text"]).otherwise(none).alias("texts"),
        F.when(cell.isNotNull(), links["url"]).otherwise(none).alias("urls"),
    )


def visible_columns(spark: SparkSession, build: str) -> dict[str, tuple[str, list[Row]]]:
    """Dataset and visible columns of every view, from the catalog of a build (definitions-sized)."""
    views = {v.view_id: v for v in spark.read.parquet(f"{build}/view").collect()}
    columns = defaultdict(list)
    for c in spark.read.parquet(f"{build}/view_column").where("enable_by_default AND NOT hidden").orderBy("rank").collect():
        columns[c.view_id].append(c)
    return {v.id: (v.source, columns[number]) for number, v in views.items()}


def serve_requests(spark: SparkSession, defs: Definitions, build: str, requests: DataFrame, row_keys: Mapping[str, str] | None = None) -> ServedPages:
    """The rendered page of every search request, a row for each visible cell.

    ``build`` is the folder of a complete release (``current_build``), and
    ``requests`` a log of any length or a single request.  Rows are found as
    in ``answer_search_requests``, ties by the dataset's column in
    ``row_keys`` (``id`` by default); rows that are equal in it must be copies.
    """
    cells, refused = [], []
    for view_id, (source, columns) in visible_columns(spark, build).items():
        rows, key = read_streamed_dataset(spark, f"{build}/{source}"), (row_keys or {}).get(source, "id")
        answers = answer_search_requests(spark, defs, requests, {view_id: rows}, key)
        refused.append(answers.refused)
        # Written, as they are read twice below and their true size decides how rows are fetched.
        pages = spark.read.parquet(write_parquet_zstd(answers.pages.withColumnRenamed("id", "_of"), f"{new_work_dir(spark, 'pages')}/{view_id}"))
        stored = rows.select(F.col(f"`{key}`").cast("string").alias("_key"), *dict.fromkeys(f"`{c.name}`" for c in columns))
        fetched = stored.join(pages.select("_of").distinct(), F.col("_key") == F.col("_of"), "left_semi").dropDuplicates(["_key"])
        # Cells are rendered last, so only stored columns are moved.
        shown = F.explode(F.array(*[rendered_cell(c, rows.schema[c.name].dataType) for c in columns])).alias("c")
        placed = pages.join(fetched, F.col("_of") == F.col("_key")).select("request_id", "rank", shown)
        cells.append(placed.select("request_id", "rank", "c.*"))
    none = spark.createDataFrame([], _CELLS), spark.createDataFrame([], "request_id bigint, view_id string, reason string")
    return ServedPages(*(reduce(DataFrame.unionByName, parts, first) for parts, first in zip((cells, refused), none)))
