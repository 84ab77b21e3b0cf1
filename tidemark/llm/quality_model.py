"""Document quality as a Bradley-Terry ranking learnt from preference pairs.

Every pair of a good and a poor labelled document says that the first is preferred.  Logistic
loss on the difference of their features gives one weight per feature; a document's strength is
the weighted sum, and a quantile of all labelled documents' strengths separates good from poor.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, stored, utf8
from tidemark.operators.ranking import global_positions

# Poor documents each good one is compared with, and the reverse.
RIVALS = 4

# Evenly spaced quantiles of the strengths, at one of which good and poor documents are parted.
CUTS = 1001

# Score at the separating quantile; from here on a document counts as good.
GOOD_SCORE = 0.7

CLASSES = 10
WORD_FEATURES = 6


@cache
def character_classes() -> np.ndarray:
    """Class of each code point of the basic plane: case, digit, spaces, kinds of punctuation, symbol."""
    groups = {"Lu": 1, "Lt": 1, "Nd": 2, "Zs": 3, "Sm": 6, "Sc": 6, "Sk": 6, "So": 6, "Po": 7, "Cc": 9}
    kinds = [groups.get(kind := unicodedata.category(chr(c)), 0 if kind[0] in "LM" else 8) for c in range(0x10000)]
    for char, kind in {"\n": 4, ".": 5, ",": 5}.items():
        kinds[ord(char)] = kind
    return np.array(kinds, np.int64)


def features(text: bytes) -> np.ndarray:
    """Shares of neighbouring character classes, and how words and lines repeat; zeros for an empty text."""
    words = text.split()
    if not words:
        return np.zeros(CLASSES * CLASSES + WORD_FEATURES)
    points = np.frombuffer(text.decode(errors="replace").encode("utf-32-le", "replace"), "<u4")
    kinds = character_classes()[np.minimum(points, 0xFFFF)]
    neighbours = np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=CLASSES * CLASSES) / len(kinds)
    lines = [x for x in text.split(b"\n") if x]
    runs = sum(map(bytes.__eq__, words, words[1:]))
    return np.concatenate([np.sqrt(neighbours), [
        math.log1p(len(words)),
        runs / len(words),
        len(set(words)) / len(words),
        len(set(zip(words, words[1:], words[2:]))) / len(words),
        len(set(lines)) / len(lines),
        len(text) / len(words) / 10,
    ]])


def with_features(documents: DataFrame) -> DataFrame:
    """(doc_id, features) of every row."""
    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        return {"doc_id": batch.column("doc_id"), "features": [features(x) for x in utf8(batch.column("text"))]}

    return map_arrow(documents.select("doc_id", "text"), rows, "doc_id long, features array<double>")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(features, good, place) of every labelled document; places count from 1, through the poor ones first."""
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").alias("good"))
             .join(documents.select("doc_id"), "doc_id", "left_semi"))
    placed = global_positions(known, ["good", "doc_id"], shuffle_partitions(known), "place")
    # Features are far shorter than texts, so they are what meets the labels.
    return stored(with_features(documents).join(placed, "doc_id").select("features", "good", "place"), "quality_features")


def separating_strength(labelled: DataFrame, weights: np.ndarray) -> float:
    """The middle one of the quantiles that put the fewest labelled documents on the wrong side."""
    def strengths(batch: pa.RecordBatch) -> dict[str, object]:
        return {"strength": [np.array(x) @ weights for x in batch.column("features").to_pylist()], "good": batch.column("good")}

    rows = map_arrow(labelled.select("features", F.col("good").cast("int")), strengths, "strength double, good int")
    ranked = global_positions(rows.checkpoint(), ["strength"], shuffle_partitions(rows), "rank")
    at = np.linspace(0, ranked.count() - 1, CUTS)
    ranks = np.unique([np.floor(at), np.ceil(at)]).astype(int) + 1
    found = ranked.where(F.col("rank").isin(ranks.tolist())).orderBy("rank").select("strength").collect()  # at most two for each cut
    cuts = np.interp(at, ranks - 1, [r["strength"] for r in found])

    def passed(batch: pa.RecordBatch) -> dict[str, object]:
        return {"cuts": np.searchsorted(cuts, batch.column("strength").to_numpy(), "right"), "good": batch.column("good")}

    counts = np.zeros((2, CUTS + 1))
    for row in map_arrow(ranked.select("strength", "good"), passed, "cuts int, good int").groupBy("cuts", "good").agg(F.count("*").alias("n")).collect():
        counts[row["good"], row["cuts"]] = row["n"]
    # Wrong are the good documents below a cut and the poor ones from there on.
    below = counts.cumsum(axis=1)[:, :-1]
    wrong = below[1] + counts[0].sum() - below[0]
    return float(np.median(cuts[wrong == wrong.min()]))


def fit_strengths(labelled: DataFrame, rivals: int = RIVALS) -> tuple[np.ndarray, float]:
    """Feature weights, and the strength at the quantile that best separates the two labels.

    With documents of one label only there is nothing to compare: the weights are then zero and
    every document gets the side of that label.
    """
    # Imported here, because the workers that score texts load this module too.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    last = {r["good"]: r["last"] for r in labelled.groupBy("good").agg(F.max("place").alias("last")).collect()}
    if len(last) < 2:
        width = CLASSES * CLASSES + WORD_FEATURES
        return np.zeros(width), 0.0 if 1 in last else 1.0
    many = {0: last[0], 1: last[1] - last[0]}
    most = max(many.values())
    good = labelled.where("good = 1").select((F.col("place") - last[0] - 1).alias("k1"), F.col("features").alias("f1"))
    poor = labelled.where("good = 0").select((F.col("place") - 1).alias("k0"), F.col("features").alias("f0"))
    # The larger side meets each document once per rival, the smaller side as often as needed.
    pairs = (labelled.sparkSession.range(most * rivals)
             .select((F.col("id") % many[1]).alias("k1"), ((F.col("id") + F.floor(F.col("id") / most)) % many[0]).alias("k0"), (F.col("id") % 2).alias("label")))
    difference = F.zip_with("f1", "f0", lambda a, b: a - b)
    # Half of the pairs are turned round, so that both outcomes occur.
    turned = F.when(F.col("label") == 1, difference).otherwise(F.transform(difference, lambda x: -x))
    compared = pairs.join(good, "k1").join(poor, "k0").select(array_to_vector(turned).alias("features"), F.col("label").cast("double"))
    weights = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(compared).coefficients.toArray()
    return weights, separating_strength(labelled, weights)


def fit_scorer(documents: DataFrame, labels: DataFrame) -> Callable[[list[bytes]], np.ndarray]:
    """The function that scores texts, fitted on all labelled ones of ``documents``."""
    weights, cut = fit_strengths(labelled_documents(documents, labels))
    base = math.log(GOOD_SCORE / (1 - GOOD_SCORE))

    def scores(texts: list[bytes]) -> np.ndarray:
        strengths = np.array([features(x) @ weights for x in texts])
        return 1 / (1 + np.exp(-np.clip(strengths - cut + base, -500, 500)))

    return scores


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``documents``.

    ``labels`` (doc_id, quality 0 or 1) are the preferences to learn from; rows with another or no
    quality are left out, and an id labelled twice counts by its larger label.  ``score`` lies
    between 0 and 1 and is 0.7 at the separating quantile; ``predicted`` is 1 from there on.
    Only the text is scored.  Null and empty texts get the score of a text without any features.
    Repeated rows and null ids are scored like others; other columns are ignored.
    """
    scores = fit_scorer(documents, labels)

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        found = scores(utf8(batch.column("text")))
        return {"doc_id": batch.column("doc_id"), "score": found, "predicted": (found >= GOOD_SCORE).astype("int32")}

    return map_arrow(documents.select("doc_id", "text"), rows, "doc_id long, score double, predicted int")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all columns, whose text scores as good."""
    scores = fit_scorer(documents, labels)

    # Only texts go to Python; the rows wait for the answer.
    @F.arrow_udf("boolean")
    def is_good(texts: pa.Array) -> pa.Array:
        return pa.array(scores(utf8(texts)) >= GOOD_SCORE, pa.bool_())

    return documents.where(is_good("text"))
