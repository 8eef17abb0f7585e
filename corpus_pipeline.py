"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage
before it kept, and returns the documents it keeps with their columns; the last
returns the packed pieces. :func:`run` writes each result to the shared folder and
reads it back as the next stage's input, so that a lost executor costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.line_dedup import drop_shared_lines
from vitrine.llm.near_duplicates import near_duplicate_groups
from vitrine.llm.packing import pack_documents, word_encoder
from vitrine.llm.quality_outliers import judge_quality
from vitrine.llm.substring_dedup import drop_repeated_passages
from vitrine.llm.tables import read_corpus_table, written


def _without(docs: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose ``key`` is in the only column of ``rejected``, which grows with the input: both are dealt out by it."""
    return docs.join(rejected.hint("shuffle_merge"), key == rejected[rejected.columns[0]], "left_anti")


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after their texts changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source.

    Each row is judged by itself, also where ids are null or repeat.
    """
    row = F.struct("doc_id", F.xxhash64("text", "lang", "source"))
    verdicts = judge_quality(docs.select(row.alias("row"), "text", "lang", "source"), id_col="row")
    return _without(docs, row, verdicts.where("not kept").select("row"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return _measured(drop_shared_lines(docs, report=False))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of rows that repeat an id with the same text, one stays. Rows that share an id
    with different texts are one document, which stays or goes as a whole. Null ids
    are in no group.
    """
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    kept = _without(docs, docs["doc_id"], copies)
    rows = kept.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.sha2("text", 256).alias("same"))
    return rows.dropDuplicates(["id", "same"]).select("row.*")


def substring_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return _measured(drop_repeated_passages(docs, report=False))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences, with their token ids."""
    return pack_documents(docs, word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("substring dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
