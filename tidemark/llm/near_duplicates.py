"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Documents with the same set of shingles form one class, and only classes are compared.  In each
of several independent trees a class follows the path of its selected minwise tokens: the root
branches on one token, and a node branches again while it is large and its members are not yet
known to belong together.  Each tree takes the tokens in an order of its own.  Small nodes are
compared exhaustively.  In a node of any size every member is compared with one of them, which joins
a large group of near copies by as many comparisons as it has members.  Nodes that are still large
at the end of the paths hold texts with much in common: these are joined exactly, by their rarest
shingles.  All links are confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, stored, utf8
from tidemark.llm.quality_rules import hashes
from tidemark.operators.components import connected_components
from tidemark.operators.overlap import overlap_links

SHINGLE_WORDS = 5

# Minwise tokens of a class.  A tree's root uses the token of its own number, deeper nodes later ones.
TOKENS = 32

# With links at 75 percent a pair shares no root token in one of 4 ** 12, about 17 million, cases.
TREES = 12

# Tokens a large node branches on: with one path only, some links in large nodes are missed.
BRANCHES = 3

# Times a path branches below the root.  That parts texts with one passage in common; more would not
# part a family of similar texts, but lose links.
STEPS = 2

# Members of a node that are all compared with each other.
SMALL_NODE = 16

# Equal tokens below which a pair that met in a tree is not looked at more closely.  Pairs at 75 percent
# have 24 of 32 on average; one in a million has fewer than this.
LEAST_EQUAL = 12

# Classes that one task takes with their places in all trees.  Small tables would otherwise be dealt over
# a great many nearly empty files.
TASK_CLASSES = 20_000

# Bytes of shingles that one task holds to compare them.
BLOCK_BYTES = 16_000_000

MULTIPLIERS = np.random.default_rng(20_11).integers(1, 2**63, TOKENS, dtype=np.uint64) * 2 + 1


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, lower-cased in ASCII."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    coded = hashes(words).view(np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ coded[i : len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minwise_tokens(values: np.ndarray) -> bytes:
    """For each of ``TOKENS`` random orders the first shingle, as 32 bits."""
    first = np.full(TOKENS, 2**64 - 1, np.uint64)
    for at in range(0, len(values), 4096):
        scattered = values[at : at + 4096, None] * MULTIPLIERS
        first = np.minimum(first, (scattered ^ (scattered >> np.uint64(32))).min(axis=0))
    return (first >> np.uint64(16)).astype("<u4").tobytes()


def set_name(values: np.ndarray) -> int:
    """One number for a whole set of shingles; 0 for an empty one."""
    return int(hashes([values.tobytes()])[0]) if len(values) else 0


def token(number: int | Column) -> Column:
    """A class's minwise token of that number."""
    return F.substring("tokens", 4 * number + 1, 4)


def deeper_token(place: int) -> Column:
    """The token at a place (from 1) in the order of a node's tree; odd strides reach every token once."""
    return token((F.col("tree") + place * (2 * F.col("tree") + 1)) % TOKENS)


def resembling(pairs: DataFrame, classes: DataFrame, tasks: int) -> DataFrame:
    """The pairs (a, b) with enough minwise tokens in common to look at their full sets."""
    def side(end: str) -> DataFrame:
        return classes.select(F.col("name").alias(end), F.col("tokens").alias(f"{end}_tokens"))

    def alike(batch: pa.RecordBatch) -> dict[str, object]:
        tokens = [np.frombuffer(b"".join(batch.column(f"{x}_tokens").to_pylist()), "<u4").reshape(-1, TOKENS) for x in "ab"]
        return {"a": batch.column("a"), "b": batch.column("b"), "ok": (tokens[0] == tokens[1]).sum(axis=1) >= LEAST_EQUAL}

    both = pairs.coalesce(tasks).join(side("a"), "a").coalesce(tasks).join(side("b"), "b").coalesce(tasks)
    return map_arrow(both, alike, "a long, b long, ok boolean").where("ok").select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap by at least ``percent`` of their union.

    Pairs are dealt into blocks by ``b``, and each block gets every set that it needs once, so a text
    with thousands of near copies is not sent along with each of them.
    """
    blocks = 1 + (sets.agg(F.sum(F.length("shingles"))).first()[0] or 0) // BLOCK_BYTES
    # Equal blocks meet in one task by chance; with more tasks than blocks that is rare.
    tasks = 4 * blocks
    pairs = pairs.withColumn("block", F.pmod(F.xxhash64("b"), F.lit(blocks))).coalesce(tasks).checkpoint()
    a, b = (pairs.select(F.col("block").alias("for_block"), F.col(end).alias("name")).distinct() for end in "ab")
    needed = a.union(b).distinct().coalesce(tasks).join(sets, "name").coalesce(tasks)

    def overlap(pairs: pa.Table, needed: pa.Table) -> pa.Table:
        shingles = {name: np.frombuffer(x, np.uint64) for name, x in zip(needed["name"].to_pylist(), needed["shingles"].to_pylist())}
        ok = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
            a, b = shingles[a], shingles[b]
            # Sets of too different a size cannot overlap enough.
            both = len(np.intersect1d(a, b, assume_unique=True)) if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) else 0
            ok.append(100 * both >= percent * (len(a) + len(b) - both))
        return pairs.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return pairs.groupBy("block").cogroup(needed.groupBy("for_block")).applyInArrow(overlap, "a long, b long").coalesce(tasks).checkpoint()


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct()


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, document_key) for every row of ``documents``.

    Two documents are linked if their sets of five-word shingles overlap by at least ``percent`` of
    their union; a text of fewer words is one shingle.  ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the document of that id.  Null, empty and blank texts have no
    shingles and are linked with nothing.  A row without an id links nothing either, has no
    component and is kept.  Rows that share an id are looked up by their own texts, and all rows
    with a component's smallest id are kept.  ``document_key`` is ``xxhash64(doc_id, text)``, to find the
    document again.  Other columns are ignored.
    """
    def describe(batch: pa.RecordBatch) -> dict[str, object]:
        sets = [shingles(x) for x in utf8(batch.column("text"))]
        return {"doc_id": batch.column("doc_id"), "document_key": batch.column("document_key"), "n_shingles": [len(x) for x in sets], "name": [set_name(x) for x in sets],
                "tokens": [minwise_tokens(x) for x in sets]}

    texts = documents.select("doc_id", "text")
    keyed = texts.withColumn("document_key", F.xxhash64("doc_id", "text"))
    described = stored(map_arrow(keyed, describe, "doc_id long, document_key long, n_shingles long, name long, tokens binary"), "near_duplicates")
    tasks = 1 + described.count() // TASK_CLASSES
    classes = (described.where("n_shingles > 0 and doc_id is not null")
               .groupBy("name").agg(F.min("doc_id").alias("doc_id"), F.min("document_key").alias("document_key"), F.first("tokens").alias("tokens")))
    classes = stored(classes.coalesce(tasks), "near_duplicates")

    def occupied(nodes: DataFrame) -> DataFrame:
        """Members of nodes that hold several, with the size of the node and one member of it."""
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("name").alias("pivot")).where("n > 1")
        return nodes.join(sizes, "node")

    roots = F.posexplode(F.array(*[F.xxhash64(F.lit(t), token(t)) for t in range(TREES)]))
    level = stored(occupied(classes.select("name", roots.alias("tree", "node"))).coalesce(tasks), "near_duplicates")

    # Full sets are made only for classes that share a node with another, each from one of its texts.
    active = classes.join(level.select("name").distinct(), "name", "left_semi").select("document_key").coalesce(tasks)

    def full_sets(batch: pa.RecordBatch) -> dict[str, object]:
        sets = [shingles(x) for x in utf8(batch.column("text"))]
        return {"name": [set_name(x) for x in sets], "shingles": [x.tobytes() for x in sets]}

    chosen = keyed.select("document_key", "text").join(active, "document_key", "left_semi").dropDuplicates(["document_key"])
    sets = stored(map_arrow(chosen, full_sets, "name long, shingles binary"), "near_duplicates")

    links = distinct_pairs(level.select(F.col("pivot").alias("a"), F.col("name").alias("b")))
    links = confirmed(resembling(links, classes, tasks), sets, percent)
    groups = connected_components(links).checkpoint()

    def with_groups(nodes: DataFrame) -> DataFrame:
        group = F.coalesce("component", "name").alias("group")
        return nodes.join(groups.withColumnRenamed("node", "name"), "name", "left").select("tree", "node", "name", group).coalesce(tasks)

    def unsettled(nodes: DataFrame) -> DataFrame:
        """Members of nodes that are not all in one component."""
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"),
                                           F.min("name").alias("pivot"), F.min_by("group", "name").alias("pivot_group"))
        return nodes.join(sizes.where("low < high").select("node", "n", "pivot", "pivot_group"), "node").coalesce(tasks).checkpoint()

    nodes, found = with_groups(level), None
    for step in range(STEPS + 1):
        nodes = unsettled(nodes)
        small, large = nodes.where(F.col("n") <= SMALL_NODE), nodes.where(F.col("n") > SMALL_NODE)
        other = small.select("node", F.col("name").alias("b"), F.col("group").alias("other"))
        pairs = distinct_pairs(small.join(other, "node").where("name < b and group != other").select(F.col("name").alias("a"), "b")
                               .union(large.where("group != pivot_group").select(F.col("pivot").alias("a"), F.col("name").alias("b"))))
        found = pairs if found is None else found.union(pairs)
        if step == STEPS or large.isEmpty():
            break
        next_nodes = F.explode(F.array(*[F.xxhash64("node", deeper_token(step * BRANCHES + i + 1)) for i in range(BRANCHES)]))
        nodes = large.join(classes.select("name", "tokens"), "name").select("tree", next_nodes.alias("node"), "name", "group")
    links = links.union(confirmed(resembling(found.distinct(), classes, tasks), sets, percent))
    groups = connected_components(links).checkpoint()

    def members(batch: pa.RecordBatch) -> dict[str, object]:
        found = batch.column("shingles").to_pylist()
        sizes = np.array([len(x) // 8 for x in found], np.int64)
        rows = pa.array(np.repeat(np.arange(len(found)), sizes))
        return {"name": batch.column("name").take(rows), "group": batch.column("group").take(rows), "size": np.repeat(sizes, sizes),
                "member": np.frombuffer(b"".join(found), np.int64)}

    left = unsettled(with_groups(large.select("tree", "node", "name"))).select("name", "group").distinct()
    if not left.isEmpty():
        exploded = map_arrow(sets.join(left, "name"), members, "name long, group long, size long, member long")
        more = overlap_links(stored(exploded, "near_duplicates"), percent, lambda pairs: confirmed(pairs, sets, percent))
        groups = connected_components(links.union(more))
    groups = groups.withColumnRenamed("node", "name")

    named = classes.join(groups, "name", "left").select("name", "doc_id", F.coalesce("component", "name").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("name", "component_id")
    linked = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), linked)
    return (described.join(named, "name", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"), "document_key"))
