"""Turn raw documents into token ids for training, stage by stage.

Each stage is written as Parquet and read again, so a run can be inspected and
resumed between stages.  A stage takes (spark, docs, folder) and returns the
documents it leaves, with the same columns; the last one returns token ids and
each document's position in the mixture, as Parquet files are not read in order.
An empty table passes every stage as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.llm import byte_bpe, chunk_dedup, line_rules, queries, simhash, source_mix
from facetry.llm.columns import strip
from facetry.workspace import new_work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and depleted documents and remove boilerplate lines from the others.

    Null and empty texts are short.  Rows that share an id stay or go together.
    """
    return line_rules.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Rows that share this id are one document and all stay; null and empty texts are duplicates of each other.
    """
    return simhash.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document, by id, and drop documents without any text left.

    Null and empty texts go too.  Rows that share id and text are one document and all stay.
    """
    return chunk_dedup.remove_repeats(docs).filter(strip(F.col("text")) != "")


def order_by_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put all documents in an order whose every prefix keeps the sources' shares of the text.

    A null source is a source of its own; null and empty texts and repeated rows stay.
    """
    return source_mix.mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``position`` in the mixture and token ``ids`` of every document, sorted by position.

    A null or empty text has no ids.  Rows that share an id share its first position.
    """
    mixed = source_mix.mix_sources(docs.select("doc_id", "text", "source"), position="position")
    placed = mixed.select(F.struct("doc_id", "position").alias("place"), "text")
    encoded = byte_bpe.encode_texts(placed, queries.tokenizer_file(queries.BYTE_VOCABULARY), key="place")
    return encoded.select("doc_id.doc_id", "doc_id.position", "ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", order_by_mixture),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = queries.table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{work}/stage-{number}")
        docs = spark.read.parquet(f"{work}/stage-{number}")
    return docs
