"""Interleave sources to target weights with proportionate-fair scheduling.

Each source's text is cut into blocks of equal volume.  A source of weight w
(a share of one) gets block k released at time floor(k / w) with deadline
ceil((k + 1) / w), and each time slot goes to the released block with the
earliest deadline.  Every prefix of the schedule then holds each source's
share to within one block, until a source runs out.  As each document is placed
once, only weights in proportion to the sources' volume last to the end; these
are the default.

Weights are whole multiples of 1 / period, so the schedule repeats every
``period`` slots.  Only one period is worked out; the slot of any block in the
corpus follows from it by arithmetic, in parallel.  The volume that stands
before each document of a source comes from sums over slices of the source, so
that a source with a third of all rows is never put in order by one task.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetry.llm.columns import free_name, written

#: Weights are rounded to one part in so many.
PERIOD = 10_000
#: The length of a few documents, so that small sources are interleaved too.
BLOCK_CHARS = 10_000
SLICES = 4096


def whole_shares(weights: dict[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Weights as slots per period: at least one each, ``period`` in all, largest remainders first."""
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    shares = {s: max(1, int(x)) for s, x in exact.items()}
    order = sorted(exact, key=lambda s: (shares[s] - exact[s], str(s)))
    while (missing := period - sum(shares.values())) != 0:
        step = 1 if missing > 0 else -1
        for s in (order if step > 0 else [s for s in reversed(order) if shares[s] > 1])[: abs(missing)]:
            shares[s] += step
    return shares


def fair_slots(shares: dict[str | None, int], period: int = PERIOD) -> list[tuple[str | None, int, int]]:
    """One period of the schedule: (source, block, slot), earliest deadline first among released blocks."""
    blocks = sorted((k * period // n, -(-(k + 1) * period // n), str(s), k, s) for s, n in shares.items() for k in range(n))
    waiting: list[tuple] = []
    slots, at = [], 0
    for slot in range(period):
        while at < len(blocks) and blocks[at][0] <= slot:
            heapq.heappush(waiting, blocks[at][1:])
            at += 1
        _, _, block, source = heapq.heappop(waiting)
        slots.append((source, block, slot))
    return slots


def natural_weights(docs: DataFrame, source: str = "source") -> dict[str | None, float]:
    """The sources' volume: the weights that all of ``docs`` meets to the last document when each is placed once."""
    sizes = docs.groupBy(source).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("volume")).collect()
    return {r[0]: r["volume"] for r in sizes}


def mix_order(
    docs: DataFrame,
    weights: dict[str | None, float],
    key: str = "doc_id",
    source: str = "source",
    period: int = PERIOD,
    block_chars: int = BLOCK_CHARS,
    slices: int = SLICES,
) -> DataFrame:
    """The place of every document in the mixture: ``doc_id``, ``source``, ``n_chars``, ``block``, ``slot``, ``position``.

    ``weights`` names every source in ``docs`` (null is a source of its own);
    rows of other sources raise an error rather than vanish.  Documents of a
    source come in a fixed random order.  ``slot`` orders the blocks and
    ``position`` (from 0) the documents.  A document belongs to the block it
    starts in.  When a source runs out, its later slots stay empty and the
    others keep their proportions to each other.  A document's
    volume is its characters and one, so null and empty texts have a place too;
    repeated rows all stay.
    """
    spark = docs.sparkSession
    shares = whole_shares(weights, max(period, 2 * len(weights))) if weights else {}
    period = sum(shares.values())
    kind = docs.schema[source].dataType.simpleString()
    plan = spark.createDataFrame([(s, b, t, shares[s]) for s, b, t in fair_slots(shares, period)] if shares else [], f"of {kind}, nth long, offset long, share long")

    placed = docs.select(
        F.col(key).alias("doc_id"), F.col(source).alias("source"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")
    ).withColumns({"mixed": F.xxhash64("doc_id", "n_chars"), "volume": F.col("n_chars") + 1})
    placed = placed.withColumn("slice", F.pmod("mixed", F.lit(slices)))
    sums = placed.groupBy("source", "slice").agg(F.sum("volume").alias("chars"))
    before = F.sum("chars").over(Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"), F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("volume").over(Window.partitionBy("source", "slice").orderBy("mixed", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    blocks = (
        placed.withColumn("inside", F.coalesce(inside, F.lit(0)))
        .join(sums, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
        .withColumn("block", F.floor((F.col("before") + F.col("inside")) / block_chars))
    )
    shares_of = plan.groupBy(F.col("of").alias("shared")).agg(F.first("share").alias("share"))
    nth = F.col("block") % F.col("share")
    known = F.when(F.col("share").isNull(), F.raise_error(F.concat(F.lit("no weight for source "), F.coalesce(F.col("source").cast("string"), F.lit("null"))))).otherwise(F.col("share"))
    slotted = written(
        blocks.join(F.broadcast(shares_of), F.col("source").eqNullSafe(F.col("shared")), "left")
        .withColumn("share", known)
        .withColumn("turn", nth)
        .join(F.broadcast(plan.select("of", "nth", "offset")), F.col("source").eqNullSafe(F.col("of")) & (F.col("turn") == F.col("nth")))
        .select("doc_id", "source", "n_chars", "block", (F.floor(F.col("block") / F.col("share")) * period + F.col("offset")).alias("slot"), "slice", "mixed"),
        "mixture",
    )
    # Slots grow with the corpus; runs of slots do not, and each is put in order on its own.
    width = (slotted.agg(F.max("slot")).first()[0] or 0) // slices + 1
    slotted = slotted.withColumn("run", F.floor(F.col("slot") / width))
    counts = slotted.groupBy("run").agg(F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(F.col("run").alias("of_run"), F.coalesce(earlier, F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("run").orderBy("slot", "slice", "mixed", "doc_id"))
    return slotted.withColumn("rank", rank).join(starts, F.col("run") == F.col("of_run")).select(
        "doc_id", "source", "n_chars", "block", "slot", (F.col("start") + F.col("rank") - 1).alias("position")
    )


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, key: str = "doc_id", source: str = "source", position: str | None = None, **options: int
) -> DataFrame:
    """All documents in mixture order, with the columns of ``docs``.

    Rows are sorted by position over the output files.  Files may be read in
    another order; ``position`` names a column to add that keeps the place.
    The same documents get the same places again.  Without ``weights`` the
    targets are ``natural_weights``.
    """
    of, place = free_name(docs, "position_of"), position or free_name(docs, "position")
    order = mix_order(docs, natural_weights(docs, source) if weights is None else weights, key, source, **options)
    # Rows that share a key take the key's first position.
    order = written(order.groupBy(F.col("doc_id").alias(of)).agg(F.min("position").alias(place)), "mixture-order")
    return docs.join(order, docs[key].eqNullSafe(order[of])).orderBy(place).select(*docs.columns, *([position] if position else []))
