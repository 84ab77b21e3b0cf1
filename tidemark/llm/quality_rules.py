"""Rule-based quality filter: word statistics of each text, and lines that many documents of a host share.

A line counts for a host once per document.  Lines found in more than a set share of a host's
documents are taken out, and a document that loses most of its words that way is rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, stored, utf8

WINDOW = 8

SYMBOLS = re.compile(rb"[#*$%&|<>]")

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "text_hash": "long", "lines": "array<long>", "line_words": "array<long>",
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    codes, _ = pd.factorize(np.array(words, object))
    # Two windows are equal exactly if both halves are, so four-word and eight-word windows get
    # numbers of their own, step by step: no hash can confuse two of them.
    for step in (1, 2, 4):
        left, right = codes[:-step].astype(np.int64), codes[step:]
        codes, _ = pd.factorize(left * (int(codes.max()) + 1) + right)
    again = np.bincount(codes)[codes] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:-WINDOW] += again
    edges[WINDOW:] -= again
    return int(np.count_nonzero(edges.cumsum()))


def hashes(values: list[bytes]) -> np.ndarray:
    """64-bit hashes."""
    return pd.util.hash_array(np.array(values, object), categorize=False).view(np.int64)


def measures(text: bytes) -> tuple:
    """The values of ``MEASURES``; ``lines`` are the distinct normalised lines that hold a word."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    spread: dict[bytes, int] = {}
    for line in lines:
        parts = line.lower().split()
        key = b" ".join(parts)
        spread[key] = spread.get(key, 0) + len(parts)
    return (len(words), len(b"".join(words).decode(errors="replace")), len(SYMBOLS.findall(text)),
            len(lines) - len(set(lines)), repeated_words(words), hashes([text])[0], hashes(list(spread)), list(spread.values()))


def common_lines(measured: DataFrame, max_host_share: float, min_documents: int) -> DataFrame:
    """(host, line, first) of the lines that too many of a host's texts share.

    Exact copies of a text count once: they are copies, not documents with a common line.
    ``first`` is the place, by id and then text, of the first document with the line.
    """
    texts = measured.groupBy("host", "text_hash").agg(F.min("row").alias("row"), F.min("place").alias("earliest"))
    hosts = texts.groupBy("host").agg(F.count("*").alias("n_texts"))
    return (measured.join(texts.select("row", "earliest"), "row")
            .select("host", "earliest", F.explode("lines").alias("line"))
            .groupBy("host", "line").agg(F.count("*").alias("n"), F.min("earliest").alias("first"))
            .where(F.col("n") >= min_documents)
            .join(hosts, "host").where(F.col("n") > F.col("n_texts") * max_host_share)
            .select("host", "line", "first"))


def apply_quality_rules(
    documents: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_host_share: float = 0.05,
    min_line_documents: int = 20,
    min_left_share: float = 0.3,
) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, n_common_words, kept, document_key).

    ``source`` is a document's host.  A normalised line (lower-case ASCII, single spaces) is common
    if more than ``max_host_share`` of the host's different texts have it, and at least
    ``min_line_documents`` of them.  Common lines are taken out of every document but the first
    that has them, by id (null last) and then by a hash of the text.  A document is kept if it passes the word rules and at least ``min_left_share``
    of its words are left.  Null and empty texts have no words and fail.  Documents without a host
    form one host of their own.  Repeated rows get a row each; other columns are ignored.
    ``document_key`` is ``xxhash64(doc_id, text)``, to find the document again.
    """
    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        found = list(zip(*map(measures, utf8(batch.column("text"))))) or [[]] * len(MEASURES)
        return {name: batch.column(name) for name in ("row", "doc_id", "document_key", "host")} | dict(zip(MEASURES, found))

    named = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("doc_id", "text").alias("document_key"), F.coalesce("source", F.lit("")).alias("host"), "text")
    schema = "row long, doc_id long, document_key long, host string, " + ", ".join(f"{k} {v}" for k, v in MEASURES.items())
    measured = stored(map_arrow(named, rows, schema), "quality_rules")
    measured = measured.withColumn("place", F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "text_hash"))
    taken_out = (measured.select("row", "host", "place", F.explode(F.arrays_zip("lines", "line_words")).alias("x"))
                 .select("row", "host", "place", F.col("x.lines").alias("line"), F.col("x.line_words").alias("words"))
                 .join(common_lines(measured, max_host_share, min_line_documents), ["host", "line"])
                 .where(F.col("place") != F.col("first"))
                 .groupBy("row").agg(F.sum("words").alias("n_common_words")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    common = F.coalesce("n_common_words", F.lit(0))
    return (measured.drop("lines", "line_words").join(taken_out, "row", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                    common.alias("n_common_words"),
                    (~failed & (F.col("n_words") - common >= F.col("n_words") * min_left_share)).alias("kept"), "document_key"))
