"""Substring deduplication by content-defined chunks.

A gear rolling hash runs over the bytes of each text.  A chunk begins at a
word whose hash is the smallest among its neighbours, so where chunks begin
depends on the words around that place alone: inserting or deleting text
elsewhere moves no other boundary, and a passage shared by two documents falls
into the same chunks in both.

Single chunks are a few words long and common phrases in a large corpus, so
stretches are compared instead: neighbouring chunks that have enough words
together.  One begins at each chunk and one ends at each chunk, so they cover a
shared passage from its first chunk to its last.  Stretches are compared by
digest over the whole corpus.  The first place that holds a stretch keeps it;
later places are repeats.  Repeats that overlap or touch, and whose first
places lie in one document in the same way, are one repeated passage, which
that document holds as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from facetry.llm.columns import free_name, written

#: A boundary word has the smallest hash among so many words on either side; chunks have at least one word more.
NEIGHBOURS = 3
MAX_CHUNK_WORDS = 64
#: Shorter passages stay.
MIN_WORDS = 20

#: One random number for each byte value, derived by hashing the value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([i]), 0) for i in range(256)], dtype=np.uint32)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FIELDS = ("place", "last", "begin", "finish", "word", "words")
_STRETCH = f"array<struct<{','.join(f'{n}:int' for n in _FIELDS)},digest:bigint>>"


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash h = (h << 1) + GEAR[byte] at every byte, over the last 32 bytes."""
    h = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        longer = h.copy()
        longer[step:] += h[:-step] << np.uint32(step)
        h = longer
    return h


def chunk_bounds(data: np.ndarray, neighbours: int = NEIGHBOURS, max_words: int = MAX_CHUNK_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end byte of each chunk of a UTF-8 text, and its number of words.

    Words end at white space; each letter of a script written without spaces
    (East Asian, by its first byte) is a word.
    """
    solid = ~_SPACE[data]
    before = np.concatenate([[False], solid[:-1]])
    begins = np.flatnonzero((solid & ~before) | ((data >= 0xE3) & (data <= 0xED)))
    if not len(begins):
        return begins, begins, begins
    last = np.flatnonzero(solid)[-1] + 1
    # The hash at the last byte before the next word covers this word and what stands before it.
    ends = np.append(begins[1:], last) - 1
    h = gear_hash(data)[ends]
    lowest = np.ones(len(h), dtype=bool)
    for i in range(1, neighbours + 1):
        lowest[i:] &= h[i:] < h[:-i]
        lowest[:-i] &= h[:-i] <= h[i:]
    lowest[0] = True
    first = np.flatnonzero(lowest)
    sizes = np.diff(np.append(first, len(begins)))
    if sizes.max() > max_words:
        first = np.concatenate([np.arange(a, a + n, max_words) for a, n in zip(first, sizes)])
        sizes = np.diff(np.append(first, len(begins)))
    return begins[first], np.append(begins[first[1:]], last), sizes


def stretch_bounds(sizes: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """First and last chunk of each stretch: the shortest from every chunk on, and up to every chunk, with ``min_words`` words."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    last = np.searchsorted(ends, starts + min_words)
    first = np.searchsorted(starts, ends - min_words, "right") - 1
    onward, back = np.flatnonzero(last < len(sizes)), np.flatnonzero(first >= 0)
    return np.divmod(np.unique(np.concatenate([onward * len(sizes) + last[onward], first[back] * len(sizes) + back])), max(len(sizes), 1))


def text_stretches(docs: DataFrame, key: str = "doc_id", min_words: int = MIN_WORDS, neighbours: int = NEIGHBOURS, max_words: int = MAX_CHUNK_WORDS) -> DataFrame:
    """One row per stretch: ``doc_id``, its first chunk ``place`` and its ``last``, ``begin`` and ``finish`` bytes, ``word`` (words before it), ``words`` and ``digest``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in _FIELDS] + [("digest", pa.int64())]))
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                rows, digests = [], []
                for text in part.column(1):
                    raw = text.as_py().encode("utf-8", "surrogatepass")
                    a, b, n = chunk_bounds(np.frombuffer(raw, np.uint8), neighbours, max_words)
                    chunks = b"".join([xxhash.xxh3_64_digest(raw[i:j].rstrip()) for i, j in zip(a.tolist(), b.tolist())])
                    first, last = stretch_bounds(n, min_words)
                    digests += [xxhash.xxh3_64_intdigest(chunks[8 * i : 8 * j + 8]) for i, j in zip(first.tolist(), last.tolist())]
                    ends = np.cumsum(n)
                    word = (ends - n)[first]
                    rows.append(np.stack([first, last, a[first], b[last], word, ends[last] - word]).astype(np.int32))
                offsets = np.cumsum([0] + [r.shape[1] for r in rows]).astype(np.int32)
                fields = [*np.concatenate(rows, axis=1), np.array(digests, dtype=np.uint64).view(np.int64)]
                items = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(f)) for f in fields], fields=list(kind.value_type))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), items)], ["doc_id", "stretches"])

    chosen = docs.select(F.col(key).alias("doc_id"), "text").filter("text IS NOT NULL")
    return chosen.mapInArrow(cut, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, stretches {_STRETCH}").select("doc_id", F.inline("stretches"))


def repeated_passages(docs: DataFrame, key: str = "doc_id", min_words: int = MIN_WORDS, neighbours: int = NEIGHBOURS, max_words: int = MAX_CHUNK_WORDS) -> DataFrame:
    """Passages that stand earlier in the corpus, in order of key and place.

    Returns ``doc_id``, ``begin`` and ``finish`` (byte offsets in the UTF-8
    text), ``n_words`` and ``first_doc_id``, the document that holds the whole
    passage first.  Passages from different documents can overlap.  Up to a few
    words at either end of a shared passage can stay outside the span.  Null
    and empty texts hold nothing; of equal texts with ``min_words`` words all
    but the first are repeats from end to end.  Rows that share key and text
    count as one document and both keep their text.
    """
    stretches = text_stretches(docs, key, min_words, neighbours, max_words)
    first = (
        stretches.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select(F.col("digest").alias("of"), "first")
    )
    repeats = stretches.join(first, F.col("digest") == F.col("of")).filter(~F.struct("doc_id", "place").eqNullSafe(F.col("first")))
    aligned = Window.partitionBy("doc_id", "first_doc_id", "shift").orderBy("place", "last")
    reached = F.max("last").over(aligned.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeats.select("doc_id", "place", "last", "begin", "finish", "word", "words", F.col("first.doc_id").alias("first_doc_id"), (F.col("place") - F.col("first.place")).alias("shift"))
        .withColumn("opens", F.coalesce(F.col("place") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(aligned.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "first_doc_id", "shift", "run")
        .agg(F.min("begin").alias("begin"), F.max("finish").alias("finish"), (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("n_words"))
        .select("doc_id", "begin", "finish", F.col("n_words").cast("long").alias("n_words"), "first_doc_id")
    )


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str, removed: np.ndarray) -> str:
        raw, at, kept = text.encode("utf-8", "surrogatepass"), 0, []
        for span in sorted((s["begin"], s["finish"]) for s in removed):
            kept.append(raw[at : span[0]])
            at = max(at, span[1])
        return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")

    return pd.Series([t if t is None or s is None else cut(t, s) for t, s in zip(texts, spans)])


def remove_repeats(docs: DataFrame, key: str = "doc_id", **options: int) -> DataFrame:
    """Cut repeated passages from the texts; the first document that holds a passage keeps it.

    Returns every row with the columns of ``docs``.  A text that repeats
    earlier ones from end to end becomes empty.  ``n_chars``, if there, follows
    the text.
    """
    of, spans = free_name(docs, "spans_of"), free_name(docs, "spans")
    found = written(
        repeated_passages(docs, key, **options).groupBy(F.col("doc_id").alias(of)).agg(F.collect_list(F.struct("begin", "finish")).alias(spans)),
        "repeated-passages",
    )
    out = docs.join(found, docs[key].eqNullSafe(found[of]), "left")
    out = out.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(_without("text", spans)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
