"""A dataset whose rows are corrected by later versions, with facet lists that follow.

Rows have an integer key and a version.  The dataset is stored in key ranges,
one folder each.  Merging corrections rewrites only the ranges that they
touch; all other files stay as they are, and a read needs no aggregation, as
each key is stored once.

A list of states says which folder of each range is current.  A merge adds a
state last, so readers see whole merges only, and a merge that stops part way
is never seen.  Merging the same rows again changes nothing, which makes
restarted streams exact.  Folders of older states are not removed, since
readers may still use them.

Facet values are counted with each merge: pairs of the new rows of a range are
added, those of its old rows taken away, and a pair without rows is gone.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from facetry.operators.facets import PAIR_FIELDS, FacetSpec, facet_pair_counts
from facetry.sources.writers import write_parquet_zstd

#: Keys to a range: at most so many rows are written again for one correction.
RANGE_KEYS = 1_000_000


@dataclass(frozen=True)
class CorrectedDataset:
    """The dataset in folder ``path``, keyed by ``key``, of which the greatest ``version`` is kept."""

    spark: SparkSession
    path: str
    key: str
    version: str
    facets: Sequence[FacetSpec] = ()
    range_keys: int = RANGE_KEYS

    def _state(self) -> Row | None:
        """The newest state: ``number``, ``folders`` by range, and the folder of facet ``counts``."""
        try:
            return self.spark.read.parquet(f"{self.path}/states").orderBy(F.desc("number")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self) -> DataFrame:
        """The kept version of every key, once each."""
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"no dataset at {self.path}")
        return self.spark.read.parquet(*state.folders.values())

    def facet_counts(self) -> DataFrame:
        """Facet pairs with their sort keys and ``row_count``, the number of kept rows behind each."""
        return self.spark.read.parquet(self._state().counts)

    def merge(self, arriving: DataFrame) -> None:
        """Replace the rows that ``arriving`` holds newer versions of, and add those with new keys.

        At equal versions the arriving row is kept.  Rows without a key are refused.
        """
        state, build = self._state(), f"{self.path}/merges/{uuid.uuid4().hex}"
        folders = dict(state.folders) if state else {}
        number = F.floor(F.col(self.key) / F.lit(self.range_keys)).cast("bigint")
        touched = [r[0] for r in arriving.select(number.alias("range")).distinct().collect()]
        if None in touched:
            raise ValueError(f"rows without {self.key}")
        if not touched and state:
            return
        old = [folders[r] for r in touched if r in folders]
        stored = self.spark.read.parquet(*old) if old else None
        rows = arriving.withColumn("_arrived", F.lit(True))
        if stored is not None:
            rows = rows.unionByName(stored.withColumn("_arrived", F.lit(False)))
        kept = rows.groupBy(F.col(self.key).alias("_key")).agg(F.max_by(F.struct(*arriving.columns), F.struct(self.version, "_arrived")).alias("_row"))
        kept.select("_row.*").withColumn("_range", number).write.partitionBy("_range").option("compression", "zstd").parquet(f"{build}/rows")
        folders |= {r: f"{build}/rows/_range={r}" for r in touched}
        if self.facets:
            new = self.spark.read.schema(arriving.schema).parquet(*[folders[r] for r in touched]) if touched else arriving
            write_parquet_zstd(self._recounted(new, stored, state), f"{build}/counts")
        # One row in one file: the new state appears whole or not at all.
        values = [((state.number if state else 0) + 1, folders, f"{build}/counts")]
        self.spark.createDataFrame(values, "number long, folders map<long,string>, counts string").coalesce(1).write.mode("append").parquet(f"{self.path}/states")

    def _recounted(self, new: DataFrame, old: DataFrame | None, state: Row | None) -> DataFrame:
        signed = [facet_pair_counts(new, self.facets)]
        if old is not None:
            signed.append(facet_pair_counts(old, self.facets).withColumn("row_count", -F.col("row_count")))
        if state is not None:
            signed.append(self.spark.read.parquet(state.counts))
        summed = reduce(DataFrame.unionByName, signed).groupBy("facet", *PAIR_FIELDS).agg(F.sum("row_count").alias("row_count"))
        return summed.where("row_count > 0")


def stream_corrections(arriving: DataFrame, dataset: CorrectedDataset, checkpoint: str, available_now: bool = True):
    """Start a stream that merges ``arriving`` into ``dataset``, batch by batch; returns the ``StreamingQuery``.

    ``checkpoint`` must be kept to resume.  With ``available_now`` the query
    merges what has arrived and stops.
    """
    writer = arriving.writeStream.foreachBatch(lambda batch, _: dataset.merge(batch)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
