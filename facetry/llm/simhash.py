"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by bit distance.

Fingerprints that differ in at most ``radius`` bits are linked, exactly: all
are compared tile by tile.  A tile holds the fingerprints with the same number
of ones in each 16-bit quarter.  Flipping one bit changes one of these four
counts by one, so two tiles whose counts differ by more than the radius in sum
cannot hold a linked pair and are skipped; of random pairs under 2 % are left.
Tiles are cut into blocks of bounded size, and one task compares two blocks at
a time with exclusive-or and bit counts in numpy.

Equal fingerprints are merged before the comparison, and a comparison returns
a spanning forest of the links it found rather than the links, so thousands of
near copies cost a row each and not a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.columns import free_name, written
from facetry.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
QUARTERS = 4
BLOCK_SIZE = 4096
_STRIP = 256
_HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if more than half of the shingle hashes have it set.

    A-Z are lower-cased; words end at ASCII white space.  A text shorter than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[i : i + _HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` (the key) and ``bits``, the fingerprint as a signed long, of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    chosen = docs.select(F.col(key).alias("doc_id"), "text")
    return chosen.mapInArrow(compute, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, bits long")


def _spanning_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest with the components of all links between two blocks, or within one."""
    nodes = left if right is None else np.concatenate([left, right])
    other, shift = (left, 0) if right is None else (right, len(left))
    parent = np.arange(len(nodes))
    for start in range(0, len(left), _STRIP):
        # As unsigned numbers: of a negative one, numpy counts the bits of its absolute value.
        near = np.bitwise_count((left[start : start + _STRIP, None] ^ other[None, :]).view(np.uint64)) <= radius
        a, b = np.nonzero(near)
        a, b = parent[a + start], parent[b + shift]
        while len(a):
            open_ = a != b
            a, b = a[open_], b[open_]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, up := parent[parent]):
                parent = up
            a, b = parent[a], parent[b]
    moved = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[moved], nodes[parent[moved]]


def near_links(distinct: DataFrame, radius: int = RADIUS, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``radius`` bits into their components.

    ``distinct`` has distinct longs in column ``bits``.
    """
    mask = (1 << (64 // QUARTERS)) - 1
    counts = [F.bit_count(F.shiftrightunsigned("bits", i * 64 // QUARTERS).bitwiseAND(F.lit(mask).cast("long"))) for i in range(QUARTERS)]
    tile = sum((c * 32**i for i, c in enumerate(counts[1:], 1)), counts[0]).cast("int")
    placed = distinct.select(tile.alias("tile"), "bits")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by tile; a block ends with its tile or when it is full.
        held_tile, held = None, []

        def block() -> pa.RecordBatch:
            bits = np.concatenate(held)
            return pa.RecordBatch.from_arrays([pa.array([held_tile], pa.int32()), pa.array([int(bits[0])], pa.int64()), pa.array([bits.tobytes()], pa.binary())], ["tile", "block", "data"])

        for batch in batches:
            tiles, bits = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            edges = np.flatnonzero(np.diff(tiles)) + 1
            for t, part in zip(tiles[np.concatenate([[0], edges])] if len(tiles) else [], np.split(bits, edges)):
                for i in range(0, len(part), block_size):
                    piece = part[i : i + block_size]
                    if held and (t != held_tile or sum(map(len, held)) + len(piece) > block_size):
                        yield block()
                        held = []
                    held_tile = int(t)
                    held.append(piece)
        if held:
            yield block()

    blocks = written(
        placed.repartitionByRange("tile", "bits").sortWithinPartitions("tile", "bits").mapInArrow(cut, "tile int, block long, data binary"),
        "fingerprint-blocks",
    )
    # Half of the tiles around a tile: the other half looks at this one.
    around = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    steps = [sum(x * 32**i for i, x in enumerate(s)) for s in around]
    steps = F.array(*[F.lit(s) for s in sorted(steps) if s >= 0])
    left = blocks.select(F.col("block").alias("left_block"), F.col("data").alias("left_data"), F.col("tile").alias("left_tile"), F.explode(F.transform(steps, lambda s: s + F.col("tile"))).alias("at"))
    pairs = left.join(blocks, (F.col("at") == F.col("tile")) & ((F.col("left_tile") != F.col("tile")) | (F.col("left_block") <= F.col("block")))).select(
        "left_data", F.when((F.col("left_tile") != F.col("tile")) | (F.col("left_block") != F.col("block")), F.col("data")).alias("right_data")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _spanning_links(np.frombuffer(a.as_py(), np.int64), None if b.as_py() is None else np.frombuffer(b.as_py(), np.int64), radius)
                for a, b in zip(batch.column(0), batch.column(1))
            ]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest key reachable over links, the row's own
    included.  Null and empty texts have fingerprint 0, which is linked like
    any other.  Repeated rows stay; a null key never becomes a component's id
    unless the component has no other.  Other columns are not returned.
    """
    marked = written(fingerprints(docs, key, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    reached = connected_components(near_links(distinct.select("bits"), radius))
    grouped = distinct.join(reached, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = grouped.groupBy(F.col("component").alias("of")).agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, F.col("component") == F.col("of")).select(F.col("bits").alias("of_bits"), "component_id")
    return marked.join(named, F.col("bits") == F.col("of_bits")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, key: str = "doc_id", **options: int) -> DataFrame:
    """Keep the document with the smallest key of each group of near-duplicates.

    Returns the columns of ``docs``.  Rows that share the smallest key are one
    document and all stay.
    """
    of = free_name(docs, "kept_key")
    kept = near_duplicates(docs, key, **options).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(of)).distinct()
    return docs.join(kept, docs[key].eqNullSafe(kept[of]), "left_semi")
