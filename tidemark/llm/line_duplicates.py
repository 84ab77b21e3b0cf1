"""Removal of lines that repeat an earlier line of any document, up to one changed word.

Two lines are within one edit of each other exactly if leaving out one word of either makes them
equal, or leaving out the same word of both.  Lines therefore meet on hashed keys of what is left
without each of their words, and no line is ever compared with all others.  Most lines have no
such partner: these are set aside first, since two lines with one edit between them have the
first or the last half in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.llm.common import small_batches, stored, utf8

# Odd, so that powers can be taken back in arithmetic modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def powers(exponent: int, size: int) -> np.ndarray:
    """``BASE ** (exponent * i)`` for i below ``size``; ``exponent`` is 1 or -1."""
    factors = np.full(size, pow(BASE, exponent, 2**64), np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Spans:
    """Hashes of any stretch of a sequence of numbers, from one pass over it."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(12, len(values).bit_length())
        self.up, self.down = powers(1, size), powers(-1, size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * self.up[: len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def without(self, start: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the stretches with the number at ``at`` left out."""
        return self.of(start, at) + self.of(at + 1, end) * self.up[at - start]


class Lines:
    """The lines of a text that hold a word: number, hashed words, and a name shared by equal lines."""

    def __init__(self, text: bytes):
        chars = np.frombuffer(text.lower(), np.uint8)
        inside = np.concatenate([[False], ~BLANK[chars], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        self.words = Spans(mixed(Spans(chars).of(first, last) + (last - first).astype(np.uint64)))
        line_of_word = np.searchsorted(np.flatnonzero(chars == 10), first)
        self.numbers, self.start = np.unique(line_of_word, return_index=True)
        self.end = np.append(self.start[1:], len(first)).astype(np.int64)
        self.length = self.end - self.start
        self.names = mixed(self.words.of(self.start, self.end) + self.length.astype(np.uint64)).view(np.int64)

    def halves(self) -> np.ndarray:
        """Four keys for each line, of which lines that differ by one edit share one at least."""
        keys = []
        for shorter in (self.length, self.length - 1):
            middle = shorter // 2
            tag = shorter.astype(np.uint64) * np.uint64(2)
            keys.append(mixed(self.words.of(self.start, self.start + middle)) + tag)
            keys.append(mixed(self.words.of(self.end - (shorter - middle), self.end)) + tag + np.uint64(1))
        return mixed(np.stack(keys, axis=1)).view(np.int64)

    def variants(self, line: int) -> tuple[np.ndarray, np.ndarray]:
        """What is left of a line without each of its words: by itself, and together with the place."""
        start, end, length = self.start[line], self.end[line], self.length[line]
        at = np.arange(start, end)
        left = self.words.without(np.full(length, start), at, np.full(length, end))
        shorter = mixed(left + np.uint64(length - 1)).view(np.int64)
        return shorter, mixed(mixed(left) + (at - start).astype(np.uint64) * np.uint64(BASE) + np.uint64(length)).view(np.int64)


def describe_lines(texts: DataFrame, min_edit_words: int) -> DataFrame:
    """One row per line with a word; ``halves`` is null for lines too short to differ by an edit."""
    schema = "doc_id long, doc long, line int, name long, halves array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [Lines(x) if x else None for x in utf8(batch.column("text"))]
            many = np.array([len(x.numbers) if x else 0 for x in found], np.int64)
            found = [x for x in found if x]
            if not many.sum():
                continue
            rows = pa.array(np.repeat(np.arange(batch.num_rows), many))
            length = np.concatenate([x.length for x in found])
            keys = np.concatenate([x.halves() for x in found])
            long_enough = length >= min_edit_words
            offsets = pa.array(np.concatenate([[0], np.cumsum(long_enough * 4)]).astype(np.int32))
            halves = pa.ListArray.from_arrays(offsets, pa.array(keys[long_enough].ravel()))
            columns = [batch.column("doc_id").take(rows), batch.column("doc").take(rows),
                       pa.array(np.concatenate([x.numbers for x in found]).astype(np.int32)),
                       pa.array(np.concatenate([x.names for x in found])), halves]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "doc", "line", "name", "halves"])

    return texts.select("doc_id", "doc", "text").mapInArrow(run, schema)


def edited_lines(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """(name) of the lines with an earlier line one edit away.

    ``firsts`` has every different line once: name, place (its first) and halves.
    """
    halves = firsts.where("halves is not null").select("name", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    chosen = halves.join(shared, "half").select("name").distinct()
    wanted = firsts.join(chosen, "name").groupBy("place.doc").agg(F.collect_list(F.struct("place.line", "name")).alias("wanted"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for text, wanted_lines in zip(utf8(batch.column("text")), batch.column("wanted").to_pylist()):
                lines = Lines(text)
                place = {int(number): i for i, number in enumerate(lines.numbers)}
                for line in wanted_lines:
                    shorter, changed = lines.variants(place[line["line"]])
                    keys = np.concatenate([[line["name"]], np.unique(shorter), changed])
                    kinds = np.repeat([0, 1, 2], [1, len(keys) - 1 - len(changed), len(changed)])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), line["name"])), pa.array(keys), pa.array(kinds, pa.int32())], names=["name", "key", "kind"])

    variants = texts.join(wanted, "doc").select("text", "wanted").mapInArrow(rows, "name long, key long, kind int")
    variants = stored(variants.distinct().join(firsts.select("name", "place"), "name"), "line_duplicates")
    # Kind 0 is a whole line, 1 a line without one word, 2 the same together with the word's place.
    # A whole line meets lines without a word, and lines meet others without the word at the same place.
    earliest = variants.groupBy("key").agg(*[F.min(F.when(F.col("kind") == k, F.col("place"))).alias(f"first{k}") for k in range(3)])
    partner = F.when(F.col("kind") == 0, F.col("first1")).when(F.col("kind") == 1, F.col("first0")).otherwise(F.col("first2"))
    return variants.join(earliest, "key").where(partner < F.col("place")).select("name").distinct()


@F.pandas_udf(StringType())
def without_lines(text: pd.Series, removed: pd.Series) -> pd.Series:
    def rest(value: str | None, numbers: np.ndarray | None) -> str | None:
        if value is None or numbers is None:
            return None
        gone = set(numbers)
        return "\n".join(x for i, x in enumerate(value.split("\n")) if i not in gone)

    return pd.Series([rest(*x) for x in zip(text, removed)], dtype=object)


def remove_duplicate_lines(documents: DataFrame, min_edit_words: int = 10) -> DataFrame:
    """``documents`` with the later copies of lines taken out of ``text``, and n_removed_lines.

    Lines are compared by their words, lower-cased in ASCII.  A line goes if an earlier line is
    equal or, from ``min_edit_words`` words on, has one word more, less or changed.  Earlier means a
    smaller doc_id (null last), then a smaller line number.  Lines without a word stay.  Null and
    empty texts stay as they are, and a text may become empty.  Rows with the same id and text are
    one document and keep the same lines.  All columns are kept; one named n_removed_lines is replaced.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    lines = stored(describe_lines(texts, min_edit_words), "line_duplicates")
    place = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "doc", "line")
    firsts = stored(lines.groupBy("name").agg(F.min(place).alias("place"), F.first("halves").alias("halves"), F.count("*").alias("n")), "line_duplicates")
    edited = edited_lines(texts, firsts).withColumn("edited", F.lit(True))
    repeated = stored(firsts.join(edited, "name", "left").where("n > 1 or edited").select("name", F.col("place").alias("first"), "edited"), "line_duplicates")
    removed = (lines.withColumn("place", place).join(repeated, "name").where("edited or place != first")
               .groupBy("doc").agg(F.collect_set("line").alias("removed")))
    marked = documents.withColumn("n_removed_lines", F.xxhash64("doc_id", "text"))
    joined = marked.join(removed, marked["n_removed_lines"] == removed["doc"], "left")
    gone = removed["removed"]
    text = F.when(gone.isNull(), marked["text"]).otherwise(without_lines(F.when(gone.isNotNull(), marked["text"]), gone))
    kept = [text.alias("text") if c == "text" else marked[c] for c in documents.columns if c != "n_removed_lines"]
    return joined.select(*kept, F.coalesce(F.size(gone), F.lit(0)).alias("n_removed_lines"))
