"""Release definitions: datasets, filters, views and per-view column overrides.

Definitions are configuration written by the release's author.  They arrive
as four small tables (``dataset_defs``, ``filter_defs``, ``view_defs``,
``column_overrides``).  The catalog operators work on those tables as
DataFrames; plan builders (filters, views, facets) also need them as plain
Python values to decide which columns and expressions to use.  Only these
configuration tables are ever brought to the Spark driver, never data rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.workspace import join_path

# The filter types a definition may use.
FILTER_TYPES = ("select_list", "select", "select_in", "list_contains", "range", "location")

# Names of the catalog tables of a release; datasets may not take them.
CATALOG_TABLES = (
    "view",
    "view_filter_group",
    "view_filter",
    "view_filter_value",
    "view_column",
    "release",
)

# Version of the catalog layout written into the release table.
SCHEMA_VERSION = "v2"

# The roles a location filter maps onto dataset columns, in JSON key order.
QUERY_COLUMN_ROLES = ("column", "region", "start", "end", "strand", "bin")

DEFINITION_TABLES = ("dataset_defs", "filter_defs", "view_defs", "column_overrides")


@dataclass(frozen=True)
class QueryColumns:
    column: str | None = None
    region: str | None = None
    start: str | None = None
    end: str | None = None
    strand: str | None = None
    bin: str | None = None


@dataclass(frozen=True)
class FilterDef:
    id: str
    label: str
    position: int
    type: str
    match: str | None = None
    filter_labels: str | None = None
    min: float | None = None
    max: float | None = None
    query_columns: QueryColumns | None = None
    regex: str | None = None

    @property
    def target_column(self) -> str:
        """Column a value filter acts on: ``query_columns.column``, else the id."""
        if self.query_columns is not None and self.query_columns.column is not None:
            return self.query_columns.column
        return self.id

    @property
    def location_roles(self) -> QueryColumns:
        return self.query_columns or QueryColumns()


@dataclass(frozen=True)
class GroupDef:
    group_id: str | None
    group_label: str | None
    filter_ids: tuple[str, ...]


@dataclass(frozen=True)
class ViewColumnDef:
    name: str
    enabled: bool


@dataclass(frozen=True)
class ViewDef:
    id: str
    position: int
    url_name: str
    name: str
    source: str
    include_remaining_columns: bool
    groups: tuple[GroupDef, ...]
    columns: tuple[ViewColumnDef, ...]

    def filter_ids(self) -> list[str]:
        return [f for g in self.groups for f in g.filter_ids]


@dataclass(frozen=True)
class ColumnOverride:
    view_id: str
    column_name: str
    label: str | None = None
    sortable: bool | None = None
    hidden: bool | None = None
    type: str | None = None
    url: str | None = None
    delimiter: str | None = None


@dataclass(frozen=True)
class DerivedColumn:
    name: str
    command: str


@dataclass(frozen=True)
class DatasetDef:
    name: str
    position: int
    path: str
    filter: str | None = None
    filter_column: str | None = None
    create_columns: tuple[DerivedColumn, ...] = ()


@dataclass
class DefinitionFrames:
    """The four definition tables as DataFrames."""

    dataset_defs: DataFrame
    filter_defs: DataFrame
    view_defs: DataFrame
    column_overrides: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "DefinitionFrames":
        """Read ``<name>.parquet`` for each definition table in ``folder``."""
        frames = {t: spark.read.parquet(join_path(folder, f"{t}.parquet")) for t in DEFINITION_TABLES}
        return cls(**frames)


def _collect_rows(frames: DefinitionFrames) -> dict[str, list[dict]]:
    """Rows of the four definition tables as dicts, from one Spark job."""
    tagged = None
    for name in DEFINITION_TABLES:
        df = getattr(frames, name)
        part = df.select(
            F.lit(name).alias("_table"), F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("_row")
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    out: dict[str, list[dict]] = {name: [] for name in DEFINITION_TABLES}
    for r in tagged.collect():
        out[r["_table"]].append(json.loads(r["_row"]))
    return out


@dataclass
class Definitions:
    """Definitions as Python values, with the folder relative paths start from."""

    datasets: list[DatasetDef]
    filters: list[FilterDef]
    views: list[ViewDef]
    overrides: list[ColumnOverride]
    base_dir: str = ""
    frames: DefinitionFrames | None = field(default=None, repr=False)

    # -- lookups -----------------------------------------------------------
    def filter(self, filter_id: str) -> FilterDef:
        for f in sorted(self.filters, key=lambda f: f.position):
            if f.id == filter_id:
                return f
        raise KeyError(f"unknown filter {filter_id!r}")

    def has_filter(self, filter_id: str) -> bool:
        return any(f.id == filter_id for f in self.filters)

    def view(self, view_id: str) -> ViewDef:
        for v in self.views:
            if v.id == view_id:
                return v
        raise KeyError(f"unknown view {view_id!r}")

    def dataset(self, name: str) -> DatasetDef:
        for d in self.datasets:
            if d.name == name:
                return d
        raise KeyError(f"unknown dataset {name!r}")

    def view_filters(self, view_id: str) -> list[FilterDef]:
        """Filters placed in a view, in placement order."""
        return [self.filter(f) for f in self.view(view_id).filter_ids() if self.has_filter(f)]

    def placements(self) -> list[dict]:
        """Every filter placed in a view, numbered as in the catalog.

        ``view_filter_id`` runs densely over views in position order, then
        group rank, then place in the group; ``view_filter_group_id`` over
        views then group rank.  Unknown filter ids are numbered too, with
        no definition attached.
        """
        out = []
        filter_n = group_n = 0
        for view in sorted(self.views, key=lambda v: (v.position, v.id)):
            for group_rank, group in enumerate(view.groups, start=1):
                group_n += 1
                for place, filter_id in enumerate(group.filter_ids, start=1):
                    filter_n += 1
                    out.append(
                        {
                            "view_filter_id": filter_n,
                            "view_filter_group_id": group_n,
                            "view_id": view.id,
                            "source": view.source,
                            "filter_id": filter_id,
                            "group_rank": group_rank,
                            "rank": place,
                            "definition": self.filter(filter_id) if self.has_filter(filter_id) else None,
                        }
                    )
        return out

    def overrides_for(self, view_id: str) -> dict[str, ColumnOverride]:
        return {o.column_name: o for o in self.overrides if o.view_id == view_id}

    def ordered_views(self) -> list[ViewDef]:
        return sorted(self.views, key=lambda v: v.position)

    def ordered_datasets(self) -> list[DatasetDef]:
        return sorted(self.datasets, key=lambda d: d.position)

    # -- loading -----------------------------------------------------------
    @classmethod
    def from_frames(cls, frames: DefinitionFrames, base_dir: str = "") -> "Definitions":
        """Bring the (small, bounded) definition tables to the driver.

        The four tables are collected in one job, each row as JSON text
        tagged with its table.
        """
        tables = _collect_rows(frames)
        datasets = [
            DatasetDef(
                name=r["name"],
                position=r["position"],
                path=r["path"],
                filter=r.get("filter"),
                filter_column=r.get("filter_column"),
                create_columns=tuple(
                    DerivedColumn(c["name"], c["command"]) for c in (r.get("create_columns") or [])
                ),
            )
            for r in tables["dataset_defs"]
        ]
        filters = []
        for r in tables["filter_defs"]:
            qc = r.get("query_columns")
            filters.append(
                FilterDef(
                    id=r["id"],
                    label=r["label"],
                    position=r["position"],
                    type=r["type"],
                    match=r.get("match"),
                    filter_labels=r.get("filter_labels"),
                    min=r.get("min"),
                    max=r.get("max"),
                    query_columns=None if qc is None else QueryColumns(**{k: qc.get(k) for k in QUERY_COLUMN_ROLES}),
                    regex=r.get("regex"),
                )
            )
        views = []
        for r in tables["view_defs"]:
            views.append(
                ViewDef(
                    id=r["id"],
                    position=r["position"],
                    url_name=r["url_name"],
                    name=r["name"],
                    source=r["source"],
                    include_remaining_columns=bool(r.get("include_remaining_columns")),
                    groups=tuple(
                        GroupDef(g.get("group_id"), g.get("group_label"), tuple(g.get("filter_ids") or ()))
                        for g in (r.get("filters") or [])
                    ),
                    columns=tuple(
                        ViewColumnDef(c["name"], bool(c["enabled"]) if c.get("enabled") is not None else True)
                        for c in (r.get("columns") or [])
                    ),
                )
            )
        override_fields = ("view_id", "column_name", "label", "sortable", "hidden", "type", "url", "delimiter")
        overrides = [ColumnOverride(**{k: r.get(k) for k in override_fields}) for r in tables["column_overrides"]]
        return cls(datasets, filters, views, overrides, base_dir=base_dir, frames=frames)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Definitions":
        return cls.from_frames(DefinitionFrames.read(spark, folder), base_dir=folder)
