"""The corpus operators applied to a folder of tables.

Every function takes a session and the folder holding the tables as
``<name>.parquet`` and returns one DataFrame over the whole table.  Tokenizer
files are read from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.llm import byte_bpe, centroid_clusters, chunk_dedup, line_rules, lm_score, rule_ensemble, simhash, source_mix, token_shards, toxic_passages, url_rules, vector_tree
from facetry.workspace import join_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
DOCUMENT_END = 1

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as bit-packed token ids and check what the files hold, document by document."""
    index = token_shards.write_token_shards(table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER).decode(), DOCUMENT_END)
    read = token_shards.map_documents(token_shards.with_starts(index), token_shards.ids_crc32, "ids_crc32")
    return read.select("doc_id", "start", "n_tokens", "ids_crc32", "shard", "first")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mixture that keeps each source's share of the text from start to end."""
    docs = table(spark, folder, "documents")
    return source_mix.mix_order(docs, source_mix.natural_weights(docs))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that stand in an earlier document too, with that document."""
    return chunk_dedup.repeated_passages(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it passes the quality rules."""
    return line_rules.judge_documents(table(spark, folder, "documents")).drop("removed")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode the ids, and give digests of both."""
    vocabulary = tokenizer_file(BYTE_VOCABULARY)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, learning from labels outside the held-out quarter of documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = rule_ensemble.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like the ones labelled good than like the whole corpus."""
    good = table(spark, folder, "labels").filter("quality = 1 AND toxic = 0")
    return lm_score.score_documents(table(spark, folder, "documents"), good)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return vector_tree.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def centroid_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, with its distance to the centroid and how tight the clusters are."""
    return centroid_clusters.with_inertia(*centroid_clusters.cluster_vectors(table(spark, folder, "embeddings")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning from labels outside the held-out fifth of documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxic_passages.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")
