"""Near-duplicate listings: reposts and copies across ids and sources.

Descriptions are normalised (lower case, letters and digits only, single spaces).  Each different
text gets a MinHash signature over its five-word shingles, cut into bands.  Texts that share a band
are candidates, a candidate pair is linked if the shingles overlap enough, and groups are the
connected components of the links.  Texts of large bands, such as those on one agency's template,
are joined exactly, by their rarest shingles.

Texts go by numbers, and Spark is asked to sort and merge where all texts meet: it takes the shingles of
a text for far smaller than they are, and would send them whole to every task, by way of the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.operators.overlap import overlap_links

SHINGLE_WORDS = 5
HASHES = 32
BAND_ROWS = 2
LEAST_PERCENT = 75

# Texts of a band that are all compared with each other; in a larger one each is compared with one,
# and those that this does not join go to the exact join.
SMALL_BAND = 16


def normalized_text(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """(text, shingles) with the hashes of the shingles of each (text, norm); a shorter text is one shingle."""
    words = texts.select("text", F.split("norm", " ").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (SHINGLE_WORDS - 1)))
    parts = words.select("text", F.transform(starts, lambda i: F.concat_ws(" ", F.slice("words", i, SHINGLE_WORDS))).alias("parts"))
    return parts.select("text", F.array_distinct(F.transform("parts", lambda x: F.xxhash64(x))).alias("shingles"))


def shared_bands(sets: DataFrame) -> DataFrame:
    """(band, text, n, first) of the signature bands that several texts share."""
    signature = F.transform(F.sequence(F.lit(0), F.lit(HASHES - 1)), lambda s: F.array_min(F.transform("shingles", lambda x: F.xxhash64(s, x))))
    signed = sets.select("text", signature.alias("signature"))
    band = F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND_ROWS - 1)),
                       lambda b: F.xxhash64(b, F.slice("signature", b * BAND_ROWS + 1, BAND_ROWS)))
    bands = signed.select("text", F.explode(band).alias("band")).checkpoint()
    sizes = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("text").alias("first")).where("n > 1")
    return bands.join(sizes.hint("merge"), "band").checkpoint()


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """(a, b) of different texts in a small band, and of each text in a large one with its first."""
    other = shared.where(F.col("n") <= SMALL_BAND).select("band", F.col("text").alias("b"))
    near = shared.join(other.hint("merge"), "band").where(F.col("text") < F.col("b")).select(F.col("text").alias("a"), "b")
    large = shared.where((F.col("n") > SMALL_BAND) & (F.col("text") != F.col("first"))).select(F.col("first").alias("a"), F.col("text").alias("b"))
    return near.union(large).distinct()


def links_in_large_bands(shared: DataFrame, sets: DataFrame, links: DataFrame, confirmed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(a, b) that join the texts of large bands which ``links`` leave apart, though they overlap enough."""
    groups = connected_components(links).withColumnRenamed("node", "text")
    large = shared.where(F.col("n") > SMALL_BAND).join(groups.hint("merge"), "text", "left").select("band", "text", F.coalesce("component", "text").alias("group"))
    mixed = large.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = large.join(mixed.hint("merge"), "band", "left_semi").select("text", "group").distinct()
    members = sets.join(left.hint("merge"), "text").select(F.col("text").alias("name"), "group", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("member"))
    return overlap_links(members.checkpoint(), LEAST_PERCENT, confirmed)


def near_duplicate_groups(listings: DataFrame) -> DataFrame:
    """(node, group, group_size) of every (node, desc) that has a near duplicate; the smallest node names a group."""
    listed = listings.select("node", normalized_text(F.col("desc")).alias("norm")).where(F.length("norm") > 0).distinct().checkpoint()
    numbered = listed.select("norm").distinct().withColumn("text", F.monotonically_increasing_id()).checkpoint()
    texts = listed.join(numbered.hint("merge"), "norm").select("node", "text").checkpoint()
    sets = shingle_sets(numbered).checkpoint()
    a, b = (sets.select(F.col("text").alias(x), F.col("shingles").alias(f"shingles_{x}")).hint("merge") for x in "ab")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    enough = both * 100 >= (F.size("shingles_a") + F.size("shingles_b") - both) * LEAST_PERCENT

    def confirmed(pairs: DataFrame) -> DataFrame:
        return pairs.join(a, "a").join(b, "b").where(enough).select("a", "b").checkpoint()

    shared = shared_bands(sets)
    links = confirmed(candidate_pairs(shared))
    links = links.union(links_in_large_bands(shared, sets, links, confirmed))
    joined = texts.join(connected_components(links).withColumnRenamed("node", "text").hint("merge"), "text", "left")
    named = joined.select("node", F.coalesce("component", "text").alias("text")).checkpoint()
    groups = named.groupBy("text").agg(F.min("node").alias("group"), F.count("*").alias("group_size")).where("group_size > 1")
    return named.join(groups.hint("merge"), "text").select("node", "group", "group_size")
