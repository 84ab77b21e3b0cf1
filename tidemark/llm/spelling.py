"""Groups of words that differ by one letter, found in an index of variable-length grams.

Every word is cut into grams, once from its first letter on and once from its last one back.  A
gram ends as soon as it is rare: the dictionary holds the frequent grams, which are too common to
tell words apart and therefore grow.  One inserted, deleted or replaced letter affects only the gram
that it lies in, so for each place of an edit the grams before and after it are bound to be
shared.  Their lists are merged by joining on all of them at once, and what meets is compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import small_batches, stored, utf8

LETTERS = re.compile("[a-zÀ-ÿ]+")

# Different words that a task counts before it hands them on.
COUNTED_WORDS = 200_000

LONGEST_GRAM = 2

# A gram is frequent if it makes up more than one in so many of all grams of its length.  The
# dictionary therefore has fewer entries than this for each length, whatever the number of words.
RARITY = 100


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) of all runs of Latin letters in ``text``, lower-cased in ASCII."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in small_batches(batches):
            for text in utf8(batch.column("text")):
                counts.update(LETTERS.findall(text.lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """The grams shorter than the longest that are too common to end at."""
    found = set()
    for size in range(1, LONGEST_GRAM):
        starts = F.sequence(F.lit(1), F.length("word") - size + 1)
        grams = (words.where(F.length("word") >= size).select(F.explode(F.transform(starts, lambda i: F.substring(F.col("word"), i, F.lit(size)))).alias("gram"))
                 .groupBy("gram").agg(F.count("*").alias("n")))
        total = grams.agg(F.sum("n")).first()[0] or 0
        found.update(row.gram for row in grams.where(F.col("n") * RARITY > total).collect())
    return frozenset(found)


def gram_ends(word: str, frequent: frozenset[str]) -> list[int]:
    """Where the grams of a word end, from 0; letters at the end that make no whole gram are left."""
    ends, start = [0], 0
    for end in range(1, len(word) + 1):
        if end - start == LONGEST_GRAM or word[start:end] not in frequent:
            ends.append(end)
            start = end
    return ends


def merge_keys(word: str, frequent: frozenset[str], backward: frozenset[str]) -> set[str]:
    """For each place of an edit, the grams that it leaves before and after it, in one key.

    ``backward`` holds the same grams as ``frequent``, read from the end.
    """
    size = len(word)
    before, after = gram_ends(word, frequent), gram_ends(word[::-1], backward)

    def whole(ends: list[int]) -> list[int]:
        """For each number of untouched letters, how many are in whole grams."""
        reach, at = [], 0
        for letters in range(size + 1):
            if at + 1 < len(ends) and ends[at + 1] <= letters:
                at += 1
            reach.append(ends[at])
        return reach

    head, tail = whole(before), whole(after)
    # With ``place`` letters before the edit, the rest follows it or, if the edit is in the word, all but one letter.
    return {f"{word[:head[place]]} {word[size - tail[rest]:]}" for place in range(size + 1) for rest in (size - place, size - place - 1) if rest >= 0}


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all pairs of ``words`` that are one letter apart, in both directions."""
    frequent = frequent_grams(words)
    backward = frozenset(x[::-1] for x in frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [merge_keys(word, frequent, backward) for word in batch.column("word").to_pylist()]
            rows = pa.array([i for i, found in enumerate(keys) for _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([key for found in keys for key in found], pa.string()), batch.column("word").take(rows), batch.column("n").take(rows)],
                                             names=["key", "word", "n"])

    index = stored(words.mapInArrow(run, "key string, word string, n long"), "spelling")
    others = index.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    close = (F.col("word") < F.col("other")) & (F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1)
    pairs = stored(index.join(others, "key").where(close).select("word", "n", "other", "other_n").distinct(), "spelling")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where following forms ends.

    Each pass doubles the steps taken.  A form is at least twice as frequent as its word, so chains
    are short and cannot close.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(texts: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``texts`` that is long and frequent enough.

    Words are runs of Latin letters (up to U+00FF) in the column ``text``, lower-cased in ASCII, with
    at least ``min_length`` letters and ``min_count`` occurrences ``n``.  ``n_near`` counts the words one
    letter away: one inserted, deleted or replaced.  ``form`` is the most frequent of them, the first in
    code-point order among equals, if it is at least twice as frequent as the word; else it is null, as is
    ``form_n``.  ``root`` is where following forms ends, the word itself without a form.  Null and empty
    texts have no words, and other columns are ignored.
    """
    words = stored(count_words(texts).where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "spelling")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= 2 * F.col("n")
    described = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "spelling")
    roots = last_forms(described.where("form is not null"))
    return described.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
