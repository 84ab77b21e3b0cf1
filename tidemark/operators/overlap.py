"""Links between sets that overlap enough, found by the rarest members of each set."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components


def rare_members(members: DataFrame, percent: int) -> DataFrame:
    """The first members of each set, rarest first, of which two sets that overlap enough share one.

    What a whole family of sets has in common comes last, so that it brings no sets together.
    """
    counts = members.groupBy("member").agg(F.count("*").alias("n")).where("n > 1")
    of_set = Window.partitionBy("name")
    # Members of one set only come first and meet nothing; they count for the places of the others.
    place = F.row_number().over(of_set.orderBy("n", "member")) + F.col("size") - F.count("*").over(of_set)
    # The larger set of a pair has at least so many members in common with the other, and so has the smaller.
    larger = F.expr(f"size - (size * {percent} + 99) div 100 + 1")
    smaller = F.expr(f"size - (size * {2 * percent} + {99 + percent}) div {100 + percent} + 1")
    first = members.join(counts, "member").withColumn("place", place).where(F.col("place") <= larger)
    return first.select("member", "name", "size", "group", "place", (F.col("place") <= smaller).alias("early"))


def star_pairs(first: DataFrame, percent: int) -> DataFrame:
    """(a, b) of each set with one other for each of its first members: as many pairs as ``first`` has rows, at most."""
    # A member picks by a hash of its own, so that a set meets several others.
    pivot = F.min_by(F.struct("name", "group", "size"), F.xxhash64("member", "name")).alias("pivot")
    pivots = first.groupBy("member").agg(pivot, F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    fits = F.expr(f"group != pivot.group and 100 * least(size, pivot.size) >= {percent} * greatest(size, pivot.size)")
    return first.join(pivots, "member").where(fits).select(F.least("name", "pivot.name").alias("a"), F.greatest("name", "pivot.name").alias("b")).distinct()


def all_pairs(first: DataFrame, percent: int) -> DataFrame:
    """(a, b) of all sets of different groups that may overlap enough."""
    mixed = first.groupBy("member").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    first = first.join(mixed.select("member"), "member").checkpoint()
    other = first.select("member", *[F.col(c).alias(f"b_{c}") for c in ("name", "size", "group", "place")])
    # From the first member that two sets share, enough must be left in both.
    enough = f"(1 + least(size - place, b_size - b_place)) * {100 + percent} >= (size + b_size) * {percent}"
    fits = F.expr(f"group != b_group and (size < b_size or size = b_size and name < b_name) and {enough}")
    return first.where("early").join(other, "member").where(fits).select(F.col("name").alias("a"), F.col("b_name").alias("b")).distinct()


def overlap_links(members: DataFrame, percent: int, confirmed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that join all sets whose common members are at least ``percent`` of their union.

    ``members`` has a row for each member of each set: name, size (of the set), group and member.  A
    group has the name of one of its sets, and its sets are known to belong together.  ``confirmed``
    takes pairs and returns those that do overlap enough.  Sets are first compared with few others
    each, which joins large families of copies; then all pairs that are still apart are compared.
    Two sets that overlap enough are always joined, by a link of their own or by way of others.
    """
    first = rare_members(members, percent).checkpoint()
    links = confirmed(star_pairs(first, percent))
    known = first.select(F.col("name").alias("a"), F.col("group").alias("b")).distinct()
    groups = connected_components(links.select("a", "b").union(known)).withColumnRenamed("node", "name")
    regrouped = first.join(groups, "name", "left").withColumn("group", F.coalesce("component", "group")).drop("component")
    return links.union(confirmed(all_pairs(regrouped, percent)))
