"""Ready-made queries: each operator with production parameters over its whole table.

Every function takes the session and the folder of the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import line_duplicates, main_text, near_duplicates, nearest, packing, perspectives, quality_model, quality_rules, sentence_pieces, shards, token_counts
from tidemark.llm.common import read

# Folder of the tokenizer files, the same on every machine.
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str = TOKENIZERS) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(read(spark, folder, "documents"), f"{tokenizers}/piece_bpe_32k.model")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str = TOKENIZERS) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), f"{tokenizers}/word_bpe_49k.json")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt without the labels of a held-out quarter of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read(spark, folder, "labels").where(~held_out)
    scored = quality_model.score_quality(read(spark, folder, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and the one document that each group keeps."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and how many lines it lost."""
    return line_duplicates.remove_duplicate_lines(read(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth id."""
    return nearest.nearest_neighbours(read(spark, folder, "embeddings"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue from the side of each of its participants, with the spans to learn."""
    return perspectives.rotate_perspectives(read(spark, folder, "conversations"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def sentence_piece_documents(spark: SparkSession, folder: str, tokenizers: str = TOKENIZERS) -> DataFrame:
    """The SentencePiece ids of every document, and the text decoded from them."""
    model_file = f"{tokenizers}/piece_bpe_32k.model"
    return sentence_pieces.decode_documents(sentence_pieces.encode_documents(read(spark, folder, "documents"), model_file), model_file)


def sharded_documents(spark: SparkSession, folder: str, count: int = 8) -> DataFrame:
    """The shard and slot of every document, in shards of near-equal size."""
    crc32 = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    sizes = read(spark, folder, "documents").select("doc_id", shards.text_size("text").alias("size"), crc32.alias("text_crc32"))
    return shards.assign_shards(sizes, count).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
