"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept.  Between stages they are written to
the cluster's shared folder, so that a lost executor never sends the work back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import prepare, read, stored
from tidemark.llm.line_duplicates import remove_duplicate_lines
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality_model import keep_good
from tidemark.llm.quality_rules import apply_quality_rules

WORD_TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that ``judged`` does not reject, found by id and text."""
    rejected = judged.where("not kept").select("document_key").distinct()
    return docs.join(rejected, F.xxhash64(docs["doc_id"], docs["text"]) == rejected["document_key"], "left_anti")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the ranking model learnt from the labels takes for good."""
    labels = read(spark, sf_dir, "labels")
    return keep_good(docs, labels)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word rules and are not made of lines their whole source shares."""
    prepare(spark)
    return without(docs, apply_quality_rules(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; one that held nothing else is gone."""
    prepare(spark)
    cleaned = remove_duplicate_lines(docs).where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return cleaned.select([F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    prepare(spark)
    return without(docs, near_duplicate_groups(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    prepare(spark)
    return pack_documents(docs, WORD_TOKENIZER)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("MinHash near-dedup", near_dedup),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
