"""Every corpus operator on nulls, empty and long texts, repeated rows, empty tables and clashing column names."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from facetry.llm import byte_bpe, chunk_dedup, line_rules, lm_score, queries, rule_ensemble, simhash, source_mix, token_shards, url_rules, vector_tree

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits string, component int, position int, lines int, spans int, rank int, host int, words int"
LONG = " ".join(f"word{i} and{i % 7}" for i in range(30_000))
PROSE = " ".join(f"plain{i}" for i in range(80))
TEXTS = {1: None, 2: "", 3: " \n\t ", 4: PROSE, 5: PROSE, 6: LONG, 7: "one", 8: "é 日本 \x00 end", 9: "x" * 3000}


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None, None if i % 3 else "a", None, "b", 1, 2, 3, 4, 5, 6, 7) for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _vocabulary() -> bytes:
    return queries.tokenizer_file(queries.BYTE_VOCABULARY)


def _shards(docs):
    index = token_shards.write_token_shards(docs, queries.tokenizer_file(queries.WORD_TOKENIZER).decode(), 1)
    return token_shards.map_documents(token_shards.with_starts(index), token_shards.ids_crc32, "crc")


PER_ROW = {
    "line_rules": line_rules.judge_documents,
    "simhash": simhash.near_duplicates,
    "source_mix": lambda d: source_mix.mix_order(d, source_mix.natural_weights(d)),
    "byte_bpe": lambda d: byte_bpe.decode_ids(byte_bpe.encode_texts(d, _vocabulary()), _vocabulary()),
    "token_shards": _shards,
    "lm_score": lambda d: lm_score.score_documents(d, d.filter("doc_id = 4")),
    "rule_ensemble": lambda d: rule_ensemble.score_quality(d, d.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality").distinct(), trees=2),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_row_per_row(name, odd_docs, no_docs):
    got = [r.doc_id for r in PER_ROW[name](odd_docs).collect()]
    assert sorted(got) == sorted([*TEXTS, 4])
    assert PER_ROW[name](no_docs).collect() == []


def test_repeats_of_odd_texts(odd_docs, no_docs):
    assert {(r.doc_id, r.first_doc_id) for r in chunk_dedup.repeated_passages(odd_docs).collect()} == {(5, 4)}
    assert chunk_dedup.repeated_passages(no_docs).collect() == []


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_take_empty_tables(name, stage, spark, odd_docs, no_docs):
    out, none = stage(spark, odd_docs, ""), stage(spark, no_docs, "")
    assert none.collect() == []
    assert {r.doc_id for r in out.collect()} <= set(TEXTS)
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert out.columns == odd_docs.columns and none.columns == odd_docs.columns


def test_clean_documents_pass_the_rules(odd_docs):
    kept = {r.doc_id: r.text for r in line_rules.clean_documents(odd_docs).collect()}
    assert kept == {i: TEXTS[i] for i in (4, 5, 6)}


def test_odd_urls(spark):
    rows = [(1, None), (2, ""), (3, "no scheme/en/"), (4, "http://"), (5, "http://A.Com/x?y"), (5, "http://A.Com/x?y"), (6, "http://com")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in rows], "page_id long, url string, host string")
    rules = spark.createDataFrame([("com", "/", "block"), (None, "/", "block"), ("", "/", "block")], "host string, path string, verdict string")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect())
    assert got == [(i, "", "", None, "allow") for i in (1, 2, 3, 4)] + [(5, "a.com", "/x", "com/", "block")] * 2 + [(6, "com", "", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []
    assert url_rules.judge_urls(pages, rules.limit(0)).filter("rule IS NOT NULL").collect() == []


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (50, None), (100, [0.0, 0.0]), (150, [nan, 1.0]), (200, [None, 1.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, entry int")
    got = [tuple(r) for r in vector_tree.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.0)]
    assert vector_tree.nearest_neighbours(vectors.limit(0), vectors.limit(0)).collect() == []


def test_tokenizer_folder_is_a_parameter():
    assert queries.tokenizer_file(queries.BYTE_VOCABULARY, os.environ["TOKENIZER_DIR"]) == _vocabulary()
