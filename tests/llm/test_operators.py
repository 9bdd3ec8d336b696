"""Corpus operators against brute force, exact round trips and held-out labels, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from facetry.llm import byte_bpe, chunk_dedup, components, line_rules, lm_score, queries, rule_ensemble, simhash, source_mix, token_shards, url_rules, vector_tree
from facetry.llm.columns import range_ids, sample_rows
from facetry.llm.word_cache import WordCache

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def test_text_statistics_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = ["\n".join(" ".join(rng.choices(["a", "b", "#c", "dé|"], k=rng.randint(0, 9))) for _ in range(rng.randint(0, 6))) for _ in range(200)]
    got = {r.i: r for r in line_rules.text_statistics(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).collect()}
    for i, text in enumerate(texts):
        words, lines = text.split(), [x for x in text.split("\n") if x.split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {j for w, at in ((w, k) for k, w in enumerate(zip(words, words[1:], words[2:]))) if windows[w] > 1 for j in range(at, at + 3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == expected


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(2)
    banner = "Accept all cookies to continue"
    rows = [(i, f"{banner}\n{prose(rng, 60)}\n{prose(rng, 20)}", "shop") for i in range(60)]
    copied = f"{prose(rng, 40)}\n{prose(rng, 40)}"
    rows += [(100 + i, copied, "shop") for i in range(60)]
    rows += [(200, f"{prose(rng, 30)}\n" + "\n".join([banner] * 12), "shop")]
    got = {r.doc_id: r.text for r in line_rules.clean_documents(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert set(got) == {r[0] for r in rows} - {200}
    assert not any(banner in t for t in got.values())
    assert all(got[100 + i] == copied for i in range(60))


def test_all_common_lines_of_a_page_go(spark):
    rng = random.Random(14)
    common = [prose(rng, 6) for _ in range(10)]
    rows = [(i, "\n".join([*common[:5], *(prose(rng, own) for _ in range(5)), *common[5:]]), "shop") for i, own in enumerate([20, 8] * 30)]
    got = {r.doc_id: r for r in line_rules.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert all(got[i].n_removed_words == 60 and got[i].kept == (i % 2 == 0) for i in range(60))


def test_copies_of_a_page_do_not_keep_its_banner(spark):
    rng = random.Random(15)
    banner = "Accept all cookies to continue"
    pages = [f"{banner}\n{prose(rng, 60)}" for _ in range(40)]
    rows = [(i, pages[min(i, 39)], "shop") for i in range(3000)]
    got = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert len(got) == 3000 and all(r.n_removed_words == 5 and r.kept for r in got)


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    bits = np.unique(np.concatenate([seeds, *[seeds ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(30)]]))
    links = simhash.near_links(spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long"), block_size=16)
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    signed = bits.view(np.int64).tolist()
    group = {b: got.get(b, b) for b in signed}
    low = np.arange(len(bits))
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2
    for _ in range(len(bits)):
        low, before = np.where(near, low[None, :], len(bits)).min(axis=1), low
        if (low == before).all():
            break
    assert len(set(zip(low.tolist(), group.values()))) == len(set(low.tolist())) == len(set(group.values()))


def test_isolated_fingerprints_are_linked_for_every_two_bits(spark):
    flips = [(1 << i) | (1 << j) for i in range(64) for j in range(i + 1)]
    apart = [(1 << i) | (0b11 << 62) for i in range(62)]
    left = np.random.default_rng(13).integers(0, 2**64, len(flips + apart), dtype=np.uint64)
    pairs = np.stack([left, left ^ np.array(flips + apart, np.uint64)]).view(np.int64).T.tolist()
    links = simhash.near_links(spark.createDataFrame([(b,) for pair in pairs for b in pair], "bits long")).collect()
    assert {frozenset((r.a, r.b)) for r in links} == {frozenset(p) for p in pairs[: len(flips)]}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_shared_passages_are_cut_from_later_documents(spark):
    rng = random.Random(4)
    rows, passages = [], []
    for i in range(60):
        passages.append(" ".join(f"{w}{rng.randint(0, 99)}" for w in rng.choices(WORDS, k=55)))
        rows += [(2 * i, f"{prose(rng, 70)} {passages[i]} {prose(rng, 30)}"), (2 * i + 1, f"{prose(rng, 41)}\n{passages[i]}\n{prose(rng, 90)}")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = chunk_dedup.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(2 * i + 1, 2 * i) for i in range(60)}
    cut = {r.doc_id: r.text for r in chunk_dedup.remove_repeats(docs).collect()}
    for i, text in rows:
        assert cut[i] == text if i % 2 == 0 else len(cut[i].split()) < len(text.split()) - 25


def test_a_passage_stands_in_one_earlier_document_as_a_whole(spark):
    rng = random.Random(16)
    phrases = [" ".join(f"{w}{rng.randint(0, 99)}" for w in rng.choices(WORDS, k=16)) for _ in range(40)]
    whole = " ".join(f"{w}{rng.randint(0, 99)}" for w in rng.choices(WORDS, k=90))
    texts = {i: f"{prose(rng, 30)} {p} {prose(rng, 30)}" for i, p in enumerate(phrases)}
    texts |= {50: " ".join(phrases), 60: f"{prose(rng, 30)} {whole} {prose(rng, 30)}", 70: f"{prose(rng, 9)} {whole} {' '.join(phrases[::-1])}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    (found,) = chunk_dedup.repeated_passages(docs).collect()
    passage = texts[70].encode()[found.begin : found.finish].decode().strip()
    assert (found.doc_id, found.first_doc_id, found.n_words) == (70, 60, len(passage.split())) and found.n_words > 70 and passage in texts[60]
    assert {r.doc_id: r.text for r in chunk_dedup.remove_repeats(docs).collect() if r.doc_id != 70} == {i: t for i, t in texts.items() if i != 70}


def test_stretches_cover_every_passage_with_enough_words():
    rng = np.random.default_rng(17)
    for _ in range(200):
        sizes = rng.integers(1, 30, rng.integers(0, 12))
        found = list(zip(*(x.tolist() for x in chunk_dedup.stretch_bounds(sizes, 20))))
        assert all(sizes[a : b + 1].sum() >= 20 for a, b in found)
        for i in range(len(sizes)):
            for j in range(i, len(sizes)):
                inside = {c for a, b in found if i <= a and b <= j for c in range(a, b + 1)}
                assert inside == (set(range(i, j + 1)) if sizes[i : j + 1].sum() >= 20 else set())


@settings(max_examples=30, deadline=None)
@given(st.dictionaries(st.text("abcdef", min_size=1, max_size=3), st.floats(0.01, 1), min_size=1, max_size=12))
def test_every_prefix_of_the_schedule_is_fair(weights):
    shares = source_mix.whole_shares(weights, 200)
    assert sum(shares.values()) == 200
    seen = Counter()
    for source, _, slot in source_mix.fair_slots(shares, 200):
        seen[source] += 1
        assert all(abs(seen[s] - (slot + 1) * n / 200) < 1 for s, n in shares.items())


def test_mixture_keeps_all_documents_and_the_weights(spark):
    rows = [(i, "x" * 99, "big" if i % 4 else "small") for i in range(4000)]
    mixed = source_mix.mix_order(spark.createDataFrame(rows, "doc_id int, text string, source string"), {"big": 0.5, "small": 0.5}, block_chars=1000).orderBy("position").collect()
    assert [r.position for r in mixed] == list(range(4000)) and len({r.doc_id for r in mixed}) == 4000
    small = np.cumsum([r.source == "small" for r in mixed[:1900]])
    assert np.abs(small - np.arange(1, 1901) / 2).max() <= 10


def test_natural_weights_hold_to_the_last_document(spark):
    rng = random.Random(18)
    rows = [(i, "x" * rng.randint(1, 400), f"s{rng.randint(1, 20)}" if i % 3 else "hot") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    mixed = source_mix.mix_order(docs, source_mix.natural_weights(docs), block_chars=1000).orderBy("position").collect()
    sources = sorted({r.source for r in mixed})
    volume = np.cumsum([[(r.n_chars + 1) * (r.source == s) for s in sources] for r in mixed], axis=0)
    total = volume.sum(axis=1, keepdims=True)
    assert len(mixed) == 6000 and np.abs(volume - total * volume[-1] / total[-1]).max() < 4000


def test_small_sources_are_interleaved(spark):
    docs = spark.createDataFrame([(i, "x" * 2000, "abc"[i % 3]) for i in range(150)], "doc_id int, text string, source string")
    for slices in (4096, 4):
        mixed = source_mix.mix_order(docs, source_mix.natural_weights(docs), slices=slices).orderBy("position").collect()
        assert [r.position for r in mixed] == list(range(150)) and [r.slot for r in mixed] == sorted(r.slot for r in mixed)
        assert all(Counter(r.source for r in mixed[i : i + 30])[s] >= 5 for i in range(120) for s in "abc")


def test_token_ids_keep_the_order_of_the_mixture_over_several_files(spark, scratch):
    rng = random.Random(19)
    docs = spark.createDataFrame([(i, prose(rng, rng.randint(1, 90)), rng.choice("aabc")) for i in range(500)], "doc_id int, text string, source string")
    mixed = corpus_pipeline.order_by_mixture(spark, docs, "")
    order = [r.doc_id for r in mixed.collect()]
    mixed.repartition(7, "doc_id").write.parquet(f"{scratch}/mixed")
    corpus_pipeline.encode_documents(spark, spark.read.parquet(f"{scratch}/mixed"), "").repartition(5, "doc_id").write.parquet(f"{scratch}/ids")
    got = spark.read.parquet(f"{scratch}/ids").orderBy("position").collect()
    assert [(r.position, r.doc_id) for r in got] == list(enumerate(order)) and all(r.ids for r in got)


@pytest.fixture(scope="module")
def merges():
    return byte_bpe.Merges(queries.tokenizer_file(queries.BYTE_VOCABULARY))


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text(" \nthe'sind13!é日", max_size=60))
def test_byte_bpe_equals_the_public_encoder(merges, text):
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=merges.ranks, special_tokens={})
    ids, _ = WordCache(merges.encode).texts([byte_bpe.cut_words(text)])
    assert ids.tolist() == public.encode_ordinary(text)
    tokens = {rank: token for token, rank in merges.ranks.items()}
    assert b"".join(tokens[i] for i in ids) == text.encode("utf-8", "replace")


@settings(max_examples=50, deadline=None)
@given(st.integers(1, 32).flatmap(lambda b: st.tuples(st.just(b), st.lists(st.integers(0, 2**b - 1), max_size=50))))
def test_packed_ids_round_trip(case):
    bits, ids = case
    data = token_shards.pack_ids(np.array(ids, np.uint32), bits)
    assert len(data) == -(-len(ids) * bits // 8)
    assert token_shards.unpack_ids(data, bits, len(ids)).tolist() == ids


def test_shards_hold_what_the_tokenizer_gives(spark):
    definition = queries.tokenizer_file(queries.WORD_TOKENIZER).decode()
    rng = random.Random(6)
    texts = {i: prose(rng, rng.randint(0, 3000)) for i in range(40)} | {40: "<|endoftext|> a\x00b", 41: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    index = token_shards.with_starts(token_shards.write_token_shards(docs, definition, 1))
    got = {r.doc_id: r for r in token_shards.map_documents(index, token_shards.ids_crc32, "crc").collect()}
    model, start = Tokenizer.from_str(definition), 0
    model.encode_special_tokens = True
    for i, text in texts.items():
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1])
        assert (got[i].start, got[i].n_tokens, got[i].crc) == (start, len(ids), token_shards.ids_crc32(ids))
        start += len(ids)


def test_url_rules_equal_trying_every_rule(spark):
    rng = random.Random(7)
    hosts = [".".join(rng.choices(["a", "b", "www", "a-b"], k=rng.randint(1, 4))) for _ in range(60)]
    paths = ["", "/", "/x", "/x/y", "/xy"]
    rules = {(rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(40)}
    urls = {i: (rng.choice(hosts), rng.choice(paths)) for i in range(400)}
    got = url_rules.judge_urls(
        spark.createDataFrame([(i, f"http://{h}{p}?q") for i, (h, p) in urls.items()], "page_id int, url string"),
        spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string"),
    )
    for r in got.collect():
        host, path = urls[r.page_id]
        fits = [(len(h) + len(p), len(h), h + p, v) for (h, p), v in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        longest = max((f[0] for f in fits), default=0)
        assert (r.rule, r.verdict) in [f[2:] for f in fits if f[0] == longest] or (not fits and (r.rule, r.verdict) == (None, "allow"))


def test_vector_search_recall(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id int, embedding array<double>")
    found = vector_tree.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), leaf_vectors=100).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = sum(r.vec_id in np.argsort(-(unit @ unit[r.query_id]))[1:6] for r in found)
    assert len(found) == 300 and hits >= 0.9 * 300


def test_rules_find_junk_on_held_out_documents(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 80) if i % 3 else " ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=80)), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    scored = rule_ensemble.score_quality(docs.drop("quality"), docs.filter("doc_id < 200"), trees=5).filter("doc_id >= 200").collect()
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in scored) >= 95


def _plain_losses(texts: dict[int, str], target: set[int], vocabulary: int) -> dict[int, tuple[float, float]]:
    """Target and background loss of each text, word by word from plain counters."""
    split = {i: ["", *t.lower().split()] for i, t in texts.items()}
    models = []
    for members in (target, set(texts)):
        one = Counter(w for i in members for w in split[i])
        two = Counter(p for i in members for p in zip(split[i], split[i][1:]))
        models.append((members, one, two, sum(len(split[i]) - 1 for i in members)))
    out = {}
    for i, words in split.items():
        means = []
        for members, one, two, size in models:
            own, total = int(i in members), 0.0
            for a, b in zip(words, words[1:]):
                alone = (one[b] - own + 1) / (size - own + vocabulary)
                total -= log((two[a, b] - own + lm_score.SMOOTHING * alone) / (one[a] - own + lm_score.SMOOTHING))
            means.append(total / (len(words) - 1))
        out[i] = tuple(means)
    return out


def test_language_model_losses_equal_plain_counts_however_texts_are_cut_up(spark):
    rng = random.Random(12)
    halves = WORDS[:90], WORDS[60:]
    texts = {i: " ".join(rng.choices(halves[i % 2], k=rng.randint(1, 60))).title() for i in range(120)}
    target = {i for i in texts if i % 4 == 0}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    vocabulary = lm_score.vocabulary_size(lm_score.text_blocks(docs))
    assert vocabulary == pytest.approx(len({w for t in texts.values() for w in t.split()}) + 1, rel=0.03)
    expected = _plain_losses(texts, target, vocabulary)
    for options in ({}, {"block_words": 100, "part_entries": 50}):
        got = {r.doc_id: r for r in lm_score.score_documents(docs, docs.filter("doc_id % 4 = 0"), **options).collect()}
        assert got.keys() == texts.keys()
        for i, (wanted, usual) in expected.items():
            assert (got[i].target_loss, got[i].background_loss) == pytest.approx((wanted, usual), rel=1e-9)
    # Texts that are like the target but not in it score below the others.
    assert max(got[i].difference for i in texts if i % 4 == 2 and got[i].n_words > 20) < min(got[i].difference for i in texts if i % 2 and got[i].n_words > 20)


def test_lone_vectors_get_full_answers(spark):
    """Tight clusters take most leaves; a vector on its own still finds as many neighbours as there are."""
    rng = np.random.default_rng(2)
    tight = [c + rng.normal(0, 1e-3, 8) for c in np.eye(8)[:7] for _ in range(300)]
    lone = [np.eye(8)[7] + rng.normal(0, 0.3, 8) for _ in range(4)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(lone + tight)], "vec_id long, embedding array<double>")
    found = vector_tree.nearest_neighbours(rows, rows.filter("vec_id < 4 OR vec_id % 50 = 0"), leaf_vectors=20).groupBy("query_id").count().collect()
    assert {r["count"] for r in found} == {5} and len(found) == 4 + 42


def test_samples_stay_small_over_many_tasks(spark):
    many = spark.range(0, 400_000, 1, 300)
    assert 800 < sample_rows(many, 1000).count() < 1200
    assert sample_rows(many.limit(50), 1000).count() == 50
    part = range_ids(many, "id", 16)
    sizes = many.groupBy(part(F.col("id")).alias("part")).count().collect()
    assert len(sizes) == 16 and max(r["count"] for r in sizes) < 2 * 400_000 / 16
