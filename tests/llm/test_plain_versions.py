"""Whole results of corpus operators against plain Python versions, on texts made up here."""

from __future__ import annotations

import random
from collections import defaultdict
from math import exp

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from facetry.llm import chunk_dedup, line_rules, rule_ensemble, simhash, source_mix

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def test_statistics_leave_other_columns_alone(spark):
    names = ["words", "windows", "high", "hashes", "others", "lines", "a.b"]
    docs = spark.createDataFrame([("one two three one two three", *names, 99)], ", ".join(f"`{n}` string" for n in ["text", *names]) + ", n_words int")
    got = line_rules.text_statistics(docs)
    assert got.columns == [*names, *line_rules.STATISTICS]
    assert tuple(got.first()) == (*names, 6, 22, 0, 0, 6)
    assert line_rules.text_statistics(docs.select("text")).columns == line_rules.STATISTICS


def test_common_lines_equal_a_plain_count(spark):
    rng = random.Random(31)
    pool = [rng.getrandbits(60) for _ in range(40)]
    rows = [(rng.choice(["a", "b", None]), [pool[int(40 * rng.random() ** 3)] for _ in range(rng.randint(0, 6))]) for _ in range(400)]
    rows += rows[:50] * 3
    got = line_rules.boilerplate_lines(spark.createDataFrame(rows, "host string, lines array<long>"), max_host_share=0.1, min_documents=8).collect()
    pages = defaultdict(set)
    for host, lines in rows:
        pages[host].add(tuple(lines))
    expected = set()
    for host, distinct in pages.items():
        for line in pool:
            n = sum(line in page for page in distinct)
            if n >= 8 and n > 0.1 * len(distinct):
                expected.add((host, line, n))
    assert expected and sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_fingerprints_equal_counting_every_bit(spark):
    rng = random.Random(32)
    texts = [None, "", " \n", "One", "one TWO", "É é x  y", *(prose(rng, n) for n in (3, 4, 50, 3000)), "same " * 70]
    got = dict(simhash.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect())
    for i, text in enumerate(texts):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in lowered.replace("\n", " ").split(" ") if w]
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert got[i] % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_compiled_rules_equal_plain_rules(spark):
    rng = random.Random(33)
    rows = [(i, prose(rng, rng.randint(0, 90)) if i % 3 else prose(rng, 40).upper() + "!" * rng.randint(0, 9), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label int")
    features = rule_ensemble.quality_features(docs)
    model = rule_ensemble.fit_rules(features.join(docs.select("doc_id", "label"), "doc_id"), trees=4)
    assert model.rules
    for row in features.withColumn("score", model.score()).collect():
        odds = model.base + sum(w for rule, w in model.rules if all((row[n] > t) == above for n, above, t in rule))
        assert abs(row.score - 1 / (1 + exp(-odds))) < 1e-9


def test_mixture_equals_a_plain_schedule(spark):
    rng = random.Random(34)
    rows = [(i, "x" * rng.randint(0, 300), rng.choice(["a", "a", "a", "b", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    weights, period, size, slices = {"a": 0.5, "b": 0.3, None: 0.2}, 20, 1000, 8
    got = {r.doc_id: r.position for r in source_mix.mix_order(docs, weights, period=period, block_chars=size, slices=slices).collect()}

    # The fixed random order of documents is a hash that only Spark computes.
    mixed = dict(docs.select("doc_id", F.xxhash64("doc_id", F.length("text").cast("long"))).collect())
    shares = {s: round(w * period) for s, w in weights.items()}
    slots, given = defaultdict(list), dict.fromkeys(shares, 0)
    for slot in range(100 * period):
        # Block k of a source with n of the slots may start at k * period / n and is due at (k + 1) * period / n.
        ready = [s for s, n in shares.items() if given[s] * period // n <= slot]
        source = min(ready, key=lambda s: (-(-(given[s] + 1) * period // shares[s]), str(s)))
        slots[source].append(slot)
        given[source] += 1
    placed = []
    for source in shares:
        before = 0
        for place, h, i, text in sorted((mixed[i] % slices, mixed[i], i, text) for i, text, s in rows if s == source):
            placed.append((slots[source][before // size], place, h, i))
            before += len(text) + 1
    assert got == {i: at for at, (*_, i) in enumerate(sorted(placed))}


def test_repeats_stand_in_the_named_document(spark):
    rng = random.Random(35)
    texts: list[list[str]] = []
    copied = []
    for i in range(150):
        words = prose(rng, rng.randint(0, 120)).split()
        if i and rng.random() < 0.6 and len(source := texts[rng.randrange(i)]) >= 60:
            at, to = rng.randrange(len(source) - 59), rng.randint(0, len(words))
            words[to:to] = source[at : at + 60]
            copied.append((i, to))
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id int, text string")
    covered = defaultdict(set)
    for r in chunk_dedup.repeated_passages(docs).collect():
        text = " ".join(texts[r.doc_id])
        passage = text[r.begin : r.finish].strip()
        assert r.first_doc_id <= r.doc_id and f" {passage} " in f" {' '.join(texts[r.first_doc_id])} "
        assert r.n_words == len(passage.split()) >= chunk_dedup.MIN_WORDS
        start = len(text[: r.begin].split())
        covered[r.doc_id] |= set(range(start, start + r.n_words))
    assert len(copied) > 20
    assert all(set(range(to + 20, to + 40)) <= covered[i] for i, to in copied)


def test_documents_without_text_left_leave_the_corpus(spark):
    text = prose(random.Random(36), 80)
    docs = spark.createDataFrame([(1, text), (2, text), (3, None), (4, " \n"), (5, "short")], "doc_id int, text string")
    assert sorted(map(tuple, corpus_pipeline.cut_repeated_passages(spark, docs, "").collect())) == [(1, text), (5, "short")]
