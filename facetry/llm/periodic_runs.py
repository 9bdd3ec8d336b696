"""Runs of words that repeat with a period, such as a sentence pasted again and again.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are
equal), at least two periods long, that no neighbouring word extends.  Runs
are found with a dictionary of basic factors: for each power of two, all word
sequences of that length get equal numbers where they are equal.  A sequence
that occurs again within twice its length proposes the distance as a period.
Occurrences closer than half the length form arithmetic progressions, whose
ends propose the distances between progressions.  Proposals are extended to
both sides by comparing numbers of ever shorter sequences, then deduplicated.

Only sequences that occur twice in a text are kept for the next length, so
ordinary prose costs little more than its words.  Texts are read in blocks and
never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shorter runs are ordinary language.
MIN_LENGTH = 12
#: A task works on about so much text at a time, and on so many rows at most.
BLOCK_BYTES, BLOCK_ROWS = 4_000_000, 1000


class Factors:
    """Numbers of all sequences of one length that occur at least twice, by their place."""

    def __init__(self, length: int, places: np.ndarray, numbers: np.ndarray) -> None:
        self.length, self.places, self.numbers = length, places, numbers

    def at(self, places: np.ndarray) -> np.ndarray:
        """The number of the sequence at each place, -1 where it occurs only once."""
        if not len(self.places):
            return np.full(len(places), -1)
        found = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        return np.where(self.places[found] == places, self.numbers[found], -1)

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        number = self.at(a)
        return (number >= 0) & (number == self.at(b))

    def doubled(self) -> tuple[Factors, np.ndarray]:
        """Sequences of twice the length, and their places grouped by sequence."""
        second = self.at(self.places + self.length)
        whole = np.flatnonzero(second >= 0)
        return repeated(2 * self.length, self.places[whole], self.numbers[whole] * (len(self.places) + 1) + second[whole])


def repeated(length: int, places: np.ndarray, keys: np.ndarray) -> tuple[Factors, np.ndarray]:
    """Number the keys that occur twice or more; also their places, those of equal keys in a row and in order."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    twice = np.append(same, False) | np.append(False, same) if len(order) else np.zeros(0, bool)
    numbers = np.cumsum(np.append(True, ~same))[: len(order)][twice]
    grouped = places[order[twice]]
    back = np.argsort(grouped, kind="stable")
    return Factors(length, grouped[back], numbers[back]), grouped


def propose(factors: Factors, grouped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which sequences occur again within twice their length."""
    length, number = factors.length, factors.at(grouped)
    gap, inside = np.diff(grouped), np.diff(number) == 0
    found = []
    for ahead in (1, 2, 3, 4):  # more only fit in if some are close together, see below
        distance = grouped[ahead:] - grouped[:-ahead]
        near = np.flatnonzero((number[ahead:] == number[:-ahead]) & (distance <= 2 * length))
        found.append((grouped[near], distance[near]))
    # Progressions: occurrences of one sequence at most half its length apart; their steps are equal.
    close = inside & (gap <= length // 2)
    first, last = np.flatnonzero(~np.append(False, close)), np.flatnonzero(~np.append(close, False))
    step = np.where(last > first, np.append(gap, 0)[first], 0)
    for ahead in (1, 2, 3):
        a, b = np.arange(len(first) - ahead), np.arange(ahead, len(first))
        jump = grouped[first[b]] - grouped[last[a]]
        usable = (number[first[a]] == number[first[b]]) & ((step[a] > 0) | (step[b] > 0)) & (jump <= 2 * length)
        a, b, jump = a[usable], b[usable], jump[usable]
        stride = np.maximum(step[a], step[b])
        # The end of one progression against the beginning of the next, shifted by whole steps.
        shifts = np.minimum(np.minimum(last[a] - first[a], last[b] - first[b]), (2 * length - jump) // stride) + 1
        shift = np.arange(shifts.sum()) - np.repeat(np.cumsum(shifts) - shifts, shifts)
        found.append((np.repeat(grouped[last[a]], shifts), np.repeat(jump, shifts) + shift * np.repeat(stride, shifts)))
        # Both beginnings or both ends against each other, a few steps apart at most.
        for shift in (-2, -1, 0, 1, 2):
            found.append((grouped[first[a]] + max(-shift, 0) * stride, grouped[first[b]] - grouped[first[a]] + shift * stride))
            found.append((grouped[last[a]] - max(shift, 0) * stride, grouped[last[b]] - grouped[last[a]] + shift * stride))
    at, period = (np.concatenate(x) for x in zip(*found))
    right = (period > 0) & factors.equal(at, at + period)
    at, period = at[right], period[right]
    # Neighbouring places with one distance lie in the same run.
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    new = np.append(True, (np.diff(period) != 0) | (np.diff(at) > 1))[: len(at)]
    return at[new], period[new]


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Runs as rows of start, length and period, by start, then period.

    ``words`` holds a number for each word; several texts can stand in a row if
    no number is in two of them.
    """
    factors, grouped = repeated(1, np.arange(len(words)), words.astype(np.int64))
    levels, proposed = [], []
    while len(factors.places):
        levels.append(factors)
        # Every run repeats sequences of a quarter of min_length words or more, so shorter ones need not propose.
        if 4 * factors.length > min_length:
            proposed.append(propose(factors, grouped))
        factors, grouped = factors.doubled()
    if not proposed:
        return np.zeros((0, 3), np.int64)
    at, period = (np.concatenate(x) for x in zip(*proposed))
    start, end = at.copy(), at.copy()
    for level in reversed(levels):
        end += level.length * level.equal(end, end + period)
        start -= level.length * level.equal(start - level.length, start - level.length + period)
    length = end - start + period
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(min_length, 2 * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch with period p also has the multiples of p.
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _blocks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive rows with about ``BLOCK_BYTES`` together; a larger text is a block of its own."""
    start, ends = 0, np.cumsum(sizes)
    while start < len(sizes):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK_BYTES, "right"))
        stop = min(max(stop, start + 1), start + BLOCK_ROWS)
        yield start, stop
        start = stop


def _search(texts: list[bytes], min_length: int) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """For each text its number of words, runs, and the text that is left when each run keeps its first period."""
    split, numbers, known = [t.split() for t in texts], [], 0
    for words in split:
        index: dict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        numbers.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)) + known)
        known += len(index)
    begins = np.cumsum([0] + [len(w) for w in split])
    runs = find_runs(np.concatenate(numbers), min_length)
    of = np.searchsorted(runs[:, 0], begins)
    for i, words in enumerate(split):
        own = runs[of[i] : of[i + 1]] - [begins[i], 0, 0]
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield len(split[i]), own, b" ".join(words)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Runs of every text: ``doc_id``, ``n_words``, ``runs`` and ``collapsed``, one row per input row.

    ``runs`` lists start (number of a word, from 0), length and period, by
    start, then period.  ``collapsed`` is the text without the repeats: its
    words joined by one space, less those that a run holds after its first
    period.  A null or empty text has no words and no runs and collapses to
    an empty text; an empty table gives no rows; repeated rows all stay; other
    columns are ignored.
    """
    chosen = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for start, stop in _blocks(sizes):
                counts, runs, collapsed = zip(*_search([t or b"" for t in batch.column(1).slice(start, stop - start).to_pylist()], min_length))
                flat = np.concatenate(runs)
                offsets = pa.array(np.cumsum([0] + [len(r) for r in runs]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(run)))
                columns = [batch.column(0).slice(start, stop - start), pa.array(counts, pa.int64()), lists, pa.array(collapsed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    return chosen.mapInArrow(search, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(found: DataFrame) -> DataFrame:
    """Summary of ``periodic_runs`` per document: the longest run, and digests to compare results by.

    The longest run is the first by start, then period, among equals; its
    columns are null without runs.  ``exponent_milli`` is how often it holds
    its period, in thousandths.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.order")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.order") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
