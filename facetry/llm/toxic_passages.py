"""Toxic passages: stretches of words that speak for toxicity more than chance allows.

Each word weighs its log-odds between toxic and clean documents, with a
Dirichlet prior in proportion to the word's share of both, which keeps rare
words near zero.  A linear scan finds all maximal scoring segments of a text:
the passages that no extension and no cut improves.  The best passage of a
clean text grows with the logarithm of its length and follows an extreme-value
distribution; its two parameters turn a passage's weight into the number of
equally heavy passages to expect in a clean text of that length.  Passages
with a small expectation are toxic, and together they give the text's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.columns import sample_rows, written

#: Weights are learned from about so many labelled documents, a random sample of all.
TRAINING_ROWS = 20_000
#: Weight of the prior, in words; standard deviations between a telling word's toxic texts and their share; texts it needs.
PRIOR_WORDS, MIN_Z, MIN_TEXTS = 1000.0, 4.0, 5
#: At most so many telling words, the surest ones, make up a model.
MODEL_WORDS = 50_000
#: A passage is toxic if a clean text of the same length is expected to hold at most so many of its weight.
MAX_EXPECTED = 0.005
WORD = re.compile(r"[^\W\d_]+")

#: Begin and end in characters, and weight.
Passage = tuple[int, int, float]


def maximal_segments(pieces: Iterable[tuple[int, int, float, float]]) -> list[Passage]:
    """All maximal scoring segments, from the pieces of positive weight in order.

    A piece has begin, end, and the summed weight of everything before it and
    up to its end.  Each is joined with the nearest earlier segment from which
    the sum only grew, and links lead there directly, so time is linear.
    """
    held: list[tuple[int, int, float, float]] = []
    lower: list[int] = []  # for each segment the nearest earlier one that begins at a smaller sum
    for begin, end, before, after in pieces:
        at = len(held) - 1
        while True:
            while at >= 0 and held[at][2] >= before:
                at = lower[at]
            if at < 0 or held[at][3] >= after:
                break
            begin, before = held[at][0], held[at][2]
            del held[at:], lower[at:]
            at -= 1
        held.append((begin, end, before, after))
        lower.append(at)
    return [(begin, end, after - before) for begin, end, before, after in held]


@dataclass(frozen=True)
class PassageModel:
    """Weights of telling words and of any other word, and what clean texts hold.

    ``rate`` is the number of passages of weight 0 to expect for each word of
    a clean text; it falls by the factor e with each unit of weight, as the
    weights are log-odds of two distributions over the same words.  ``base``
    is the log-odds of a text without a toxic passage.
    """

    weights: dict[str, float]
    other: float = 0.0
    rate: float = 1.0
    base: float = 0.0

    def passages(self, text: str) -> tuple[int, list[Passage]]:
        """Number of words, and all maximal scoring segments."""
        pieces, total, last, n = [], 0.0, 0, 0
        for n, found in enumerate(WORD.finditer(text), 1):
            weight = self.weights.get(found.group().lower())
            if weight is not None:
                before = total + self.other * (n - last - 1)
                total, last = before + weight, n
                if weight > 0:
                    pieces.append((*found.span(), before, total))
        return n, maximal_segments(pieces)

    def judge(self, text: str, max_expected: float = MAX_EXPECTED) -> tuple[float, list[Passage]]:
        """Probability that a text is toxic, and its toxic passages."""
        words, found = self.passages(text)
        expected = [(p, log(self.rate * words) - p[2]) for p in found]
        toxic = [(p, e) for p, e in expected if e <= log(max_expected)]
        odds = -sum(e for _, e in toxic) if toxic else self.base
        return 1 / (1 + exp(-min(odds, 700.0))), [p for p, _ in toxic]


def _word_counts(examples: DataFrame) -> DataFrame:
    """How many different ``toxic`` and ``clean`` texts hold each word.

    A word with its two neighbours on either side counts for one text of a
    class only, so copies and near copies of a text add nothing.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, number, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = [w.lower() for w in WORD.findall(text or "")]
                padded = ["", "", *words, "", ""]
                around = [" ".join(c) for c in zip(*(padded[i:] for i in range(5)))]
                columns = [pa.array([label] * len(words), pa.int32()), pa.array([number] * len(words), pa.int64()), pa.array(words, pa.string()), pa.array(around, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["label", "number", "word", "around"])

    found = examples.select("label", F.xxhash64("text").alias("number"), "text").mapInArrow(contexts, "label int, number long, word string, around string")
    once = found.groupBy("label", "word", F.xxhash64("around").alias("around")).agg(F.min("number").alias("number"))
    return (
        once.select("label", "word", "number").distinct()
        .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )


def fit_passages(examples: DataFrame) -> PassageModel:
    """Fit a model to ``examples`` with a 0/1 ``label`` and ``text``, a bounded number of rows.

    Without words in both classes no word tells anything, and every text gets
    the smoothed share of label 1.
    """
    counts = written(_word_counts(examples), "word-counts")
    toxic, clean = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
    model = PassageModel({})
    if toxic and clean:
        both = F.col("toxic") + F.col("clean")
        prior = PRIOR_WORDS * both / (toxic + clean)
        odds = lambda count, total: F.log((F.col(count) + prior) / (total + PRIOR_WORDS - F.col(count) - prior))
        weight = odds("toxic", toxic) - odds("clean", clean)
        share = toxic / (toxic + clean)
        z = F.abs(F.col("toxic") - share * both) / F.sqrt(share * (1 - share) * both)
        telling = counts.filter(both >= MIN_TEXTS).select("word", "toxic", "clean", weight.alias("weight"), z.alias("z"))
        rows = telling.filter(F.col("z") >= MIN_Z).orderBy(F.desc("z"), "word").limit(MODEL_WORDS).collect()
        left_toxic, left_clean = toxic - sum(r.toxic for r in rows), clean - sum(r.clean for r in rows)
        model = PassageModel({r.word: r.weight for r in rows}, log((left_toxic + 1) / (toxic + 1)) - log((left_clean + 1) / (clean + 1)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(t or "") for t in batch.column(1).to_pylist()]
            heaviest = [max((p[2] for p in f), default=0.0) for _, f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array(heaviest, pa.float64())], ["label", "words", "weight"])

    passages = written(examples.select("label", "text").mapInArrow(best, "label int, words long, weight double"), "best-passages")
    # The most likely rate: expected numbers of passages as heavy as the best one average 1 over clean texts.
    texts, tails = passages.filter("label = 0").agg(F.count("*"), F.sum(F.col("words") * F.exp(-F.col("weight")))).first()
    model = replace(model, rate=max(texts, 1) / max(tails or 0.0, 1.0))
    rest = passages.filter(model.rate * F.col("words") * F.exp(-F.col("weight")) > MAX_EXPECTED) if model.weights else passages
    count, ones = rest.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    return replace(model, base=log((ones + 1) / (count - ones + 1)))


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", threshold: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document: ``doc_id``, ``score``, ``predicted`` (1 from ``threshold`` on) and ``passages``.

    ``labels`` has the key and a 0/1 label for some documents; only these are
    learned from, about ``training_rows`` of them.  ``passages`` lists begin
    and end (characters) and weight of each toxic passage.  Null and empty
    texts have none; repeated rows all stay; an empty table gives no rows;
    other columns are neither used nor returned.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("of_key"), F.col(label).cast("int").alias("label"))
    known = written(sample_rows(known, training_rows), "training-labels")
    chosen = docs.select(F.col(key).alias("doc_id"), "text")
    # The sample has a bounded size, so the texts need not be shuffled.
    model = fit_passages(written(chosen.join(F.broadcast(known), F.col("doc_id") == F.col("of_key")).select("label", "text"), "training-texts"))
    passage = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("weight", pa.float64())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [model.judge(t or "") for t in batch.column(1).to_pylist()]
            found = [[dict(zip(("begin", "end", "weight"), p)) for p in toxic] for _, toxic in judged]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in judged], pa.float64()), pa.array(found, pa.list_(passage))], ["doc_id", "score", "passages"])

    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, score double, passages array<struct<begin: int, end: int, weight: double>>"
    scored = chosen.mapInArrow(judge, schema)
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")
